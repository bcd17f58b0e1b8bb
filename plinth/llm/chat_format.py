"""Chat conversations as training text, with a mask of what to learn.

A message is a list of typed parts.  A visitor turns each part into text: a
text part into itself, an image, an audio clip or a document into a
placeholder.  The k-th placeholder of a conversation stands for the k-th
attachment, which keeps its reference and the number of tokens that the
placeholder expands to.

Control strings begin with ``<|``.  Texts never hold that pair: where one has
``<`` and ``|`` with any number of backslashes between them, one backslash is
added, and taken off again on reading.

Everything is built-in functions; a conversation is one row, so it must fit in
a single value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, SAYS, END = "<|role|>", "<|says|>", "<|end|>"
#: A message part.  Sizes that a type doesn't have are null.
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<type: string, ref: string, tokens: long>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


class PartVisitor:
    """What each type of part becomes: a column of text and one of token counts.

    Subclass it to change a type's placeholder or cost.  A part of another type
    goes to :meth:`other`.
    """

    patch, audio_rate, page_tokens = 28, 25.0, 1000

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part["text"], F.lit(""))), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        """A token for each square patch, begun ones included."""
        return F.lit("<|image|>"), F.ceil(part["width"] / self.patch) * F.ceil(part["height"] / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part["seconds"] * self.audio_rate)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), part["pages"] * self.page_tokens

    def other(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|attachment|>"), F.lit(1)

    def _visit(self, part: Column, which: int) -> Column:
        found = F.when(part["type"] == "text", self.text(part)[which])
        for kind in ("image", "audio", "document"):
            found = found.when(part["type"] == kind, getattr(self, kind)(part)[which])
        return found.otherwise(self.other(part)[which])

    def flatten(self, parts: Column) -> Column:
        """The text of a message: its parts in order, attachments as placeholders."""
        return F.coalesce(F.array_join(F.transform(parts, lambda p: self._visit(p, 0)), ""), F.lit(""))

    def attachments(self, parts: Column) -> Column:
        """Type, reference and token count (at least 1) of every part that isn't text, in order."""
        media = F.filter(F.coalesce(parts, F.array().cast(f"array<{PART}>")), lambda p: ~p["type"].eqNullSafe("text"))
        return F.transform(media, lambda p: F.struct(
            p["type"].alias("type"), p["ref"].alias("ref"), F.greatest(self._visit(p, 1), F.lit(1)).cast("long").alias("tokens"))).cast(f"array<{ATTACHMENT}>")


def text_parts(text: Column) -> Column:
    """A plain text as a message of one part."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART))


def format_conversations(messages: DataFrame, learned: Sequence[str] = ("assistant",), visitor: PartVisitor | None = None) -> DataFrame:
    """One row for each ``conv_id`` of ``messages`` (``conv_id``, ``turn``, ``role``, ``parts``).

    ``formatted``: the whole conversation, by turn; equal or missing turns
    (the latter first) follow by role and text.  ``loss``: structs (``turn``
    counted from 0, ``start``, ``length``) of the characters to learn, those
    of roles in ``learned``.  ``attachments``: what the placeholders stand
    for.  A null role or text is an empty one; a null ``conv_id`` is a
    conversation of its own.  Other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    role = F.coalesce(F.col("role"), F.lit(""))
    said = messages.select("conv_id", F.struct(
        F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), visitor.flatten(F.col("parts")).alias("text"),
        visitor.attachments(F.col("parts")).alias("media")).alias("message"))
    whole = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("message")).alias("m"))
    opened = lambda m: F.concat(F.lit(ROLE), escaped(m["role"]), F.lit(SAYS))
    span = lambda m, i: F.struct(i.alias("turn"), F.char_length(opened(m)).alias("start"), F.char_length(m["text"]).alias("length"), m["role"].alias("role"))
    loss = F.filter(F.transform("m", span), lambda s: s["role"].isin(*learned))
    return whole.select(
        "conv_id", F.array_join(F.transform("m", lambda m: F.concat(opened(m), m["text"], F.lit(END))), "").alias("formatted"),
        F.transform(loss, lambda s: s.dropFields("role")).alias("loss"),
        F.flatten(F.transform("m", lambda m: m["media"])).alias("attachments"))


def _turns(formatted: Column) -> Column:
    """The text of every turn, without the control string that ends it."""
    pieces = F.split(formatted, F.lit(r"\Q" + END + r"\E"))
    return F.slice(pieces, F.lit(1), F.size(pieces) - 1)


def read_turns(formatted: Column) -> Column:
    """An array of (``role``, ``text``) as they were before formatting, placeholders included."""
    return F.transform(_turns(formatted), lambda t: F.struct(
        unescaped(F.substring(F.substring_index(t, SAYS, 1), len(ROLE) + 1, 1 << 30)).alias("role"),
        unescaped(F.substring_index(t, SAYS, -1)).alias("text")))


def learned_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, as they were before formatting."""
    turns = F.transform(F.array(_turns(formatted)), lambda t: F.transform(
        loss, lambda s: unescaped(F.substring(F.get(t, s["turn"]), s["start"] + 1, s["length"]))))
    return F.get(turns, F.lit(0))
