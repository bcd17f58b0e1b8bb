"""Token ids of whole texts, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plinth.llm.worker_memory import kept_by_worker

#: The id written after each document.
END_ID = 2
END = END_ID.to_bytes(4, "little")
#: White space that the quick path does not expect: any but single blanks and line ends between words.
_OTHER_SPACES = re.compile("[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
_KNOWN_WORDS = 650_000
_CHARS_AT_ONCE, _BYTES_AT_ONCE = 1_000_000, 4_000_000


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """The text of a tokenizer's JSON file, read once on the driver and sent to the tasks.

    Without a path it is ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    if "://" in path:
        return "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts and remembers the ids of the words it has met.

    A byte-level tokenizer joins nothing across the blank or line end before a
    word, so a word has the same ids wherever it stands behind one.  Texts
    with other white space or with one of the tokenizer's added tokens, such
    as ``<|endoftext|>``, are encoded whole, and so are all texts if the
    tokenizer is of another kind.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        self.added = [t["content"] for t in spec.get("added_tokens") or []]
        self.by_word = (before.get("type") == "ByteLevel" and before.get("use_regex", True) and len(self.whole("\n")) == 4
                        and not before.get("add_prefix_space") and not spec.get("normalizer")
                        and not any("\n" in t for t in self.added)
                        and model.get("type") == "BPE" and model["vocab"].keys() >= set(ByteLevel.alphabet()))
        if self.by_word:
            # A byte-level token has one character for each byte it stands for.
            self.n_bytes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
            self.n_bytes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
        # Words met since the last change of generations, and those met in the one before.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        # The quick call leaves out the places of the tokens in the text.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode new words together and cut the ids where the bytes of a word end.

        A word that begins with a line end stands at the start of a line, any
        other behind a blank.
        """
        new = []
        for word in words:
            ids = self.older.get(word)
            if ids is None:
                new.append(word)
            else:
                self.known[word] = ids
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            text = "".join(w if w[0] == "\n" else " " + w for w in part)
            data, raw = self.whole(text), np.frombuffer(text.encode(), np.uint8)
            ends = np.cumsum(self.n_bytes[np.frombuffer(data, "<u4")])
            starts = (np.searchsorted(ends, np.flatnonzero((raw == 32) | (raw == 10)), "right") * 4).tolist()
            for word, start, end in zip(part, starts, [*starts[1:], len(data)], strict=True):
                self.known[word] = data[start:end]

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        group, size = [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > _CHARS_AT_ONCE:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _words(self, text: str) -> list[str] | None:
        """Words in order, those at the start of a line with the line end before them."""
        if any(t in text for t in self.added):
            return None
        text = "\n" + text
        if any(x in text for x in ("  ", "\n\n", " \n", "\n ")) or text[-1] in " \n" or _OTHER_SPACES.search(text):
            return None
        return text.replace("\n", " \n").split(" ")[1:]

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        split = [self._words(t) if self.by_word else None for t in texts]
        if len(self.known) > _KNOWN_WORDS:
            self.known, self.older = {}, self.known
        words = list(chain.from_iterable(filter(None, split)))
        ids = list(map(self.known.get, words))
        new = {w for w, own in zip(words, ids) if own is None}
        if new:
            self.learn(new)
            ids = [own or self.known[w] for w, own in zip(words, ids)]
        at = 0
        for text, own in zip(texts, split):
            if own is None:
                yield self.whole(text)
            else:
                # The line end put before the text is taken off again.
                yield b"".join(ids[at:at + len(own)])[4:]
                at += len(own)


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return kept_by_worker(("text encoder", tokenizer_json), lambda: TextEncoder(tokenizer_json))


def encoded_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``ids``: the ids of each whole text with :data:`END_ID` behind them.

    A null text counts as empty.  Results leave a task in small batches, so it
    never holds the ids of many documents.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_json)
        for batch in batches:
            ids, first, size = [], 0, 0
            for end, own in enumerate(encoder(t.as_py() for t in batch.column(1)), 1):
                ids.append(own + END)
                size += len(own)
                if size > _BYTES_AT_ONCE or end == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(ids, pa.binary())], ["doc_id", "ids"])
                    ids, first, size = [], end, 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")
