"""The operators applied to whole tables.

Each job is ``(spark, tables_dir) -> DataFrame``; it calls one operator with
its production settings and reports the result by document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.boosted_rules import fit_quality_trees, quality_verdict
from plinth.llm.chat_format import format_conversations, learned_texts, read_turns, text_parts
from plinth.llm.labelled import in_fold
from plinth.llm.merkle import hex_text, verify_rows
from plinth.llm.mixing import mix_sources
from plinth.llm.order_minhash import fingerprint_text, likeness, order_minhash
from plinth.llm.packing import pack_pieces, token_pieces
from plinth.llm.pairwise_quality import ACCEPT, fit_document_preference, preference_score
from plinth.llm.recurrent_lm import score_documents
from plinth.llm.simhash import near_duplicates
from plinth.llm.staging import staged
from plinth.llm.token_encoding import read_tokenizer
from plinth.llm.token_files import read_token_files, write_token_files
from plinth.llm.toxicity import DECISION, fit_document_toxicity, is_toxic, toxicity_score
from plinth.llm.whitening import fit_whitening, fixed_point, identity_error, whiten
from plinth.session import local_frame, read_table


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the fixed limits and the boosted trees; ``kept`` is the verdict."""
    docs = read_table(spark, tables_dir, "documents")
    trees = fit_quality_trees(docs, read_table(spark, tables_dir, "labels"))
    judged = docs.select("doc_id", quality_verdict(F.col("text"), trees).alias("_q"))
    return judged.select("doc_id", *[f"_q.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read the files back and list each document's ids by place, number and crc32."""
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, read_tokenizer(spark)))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens; one row for each piece."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), read_tokenizer(spark))
    pieces = staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return pack_pieces(pieces, ["doc_id", "piece"])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document it is linked to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_preference_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores learned from preference pairs, a fifth of the documents held out."""
    docs, held_out = read_table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    model = fit_document_preference(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), preference_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprint texts and edited forms of them, and say how alike they are.

    ``texts`` has ``doc_id``, ``text``, ``edited_text`` and ``next_id``, the
    document that each is also compared with.
    """
    marked = staged(texts.select(
        "doc_id", "next_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        order_minhash(F.col("text")).alias("_own"), order_minhash(F.col("edited_text")).alias("_edited")), "order-minhash")
    following = marked.select(F.col("doc_id").alias("_id"), F.col("_own").alias("_next")).dropDuplicates(["_id"])
    return marked.join(following, F.col("next_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint_text(F.col("_own")).alias("fingerprint"),
        fingerprint_text(F.col("_edited")).alias("edited_fingerprint"),
        likeness(F.col("_own"), F.col("_edited")).alias("near_edited"), likeness(F.col("_own"), F.col("_next")).alias("near_next"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, a quarter of them held out; ``toxic`` is the verdict for the document's language."""
    docs, held_out = read_table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 4, 2)
    model = fit_document_toxicity(docs.where(~held_out), read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"), "lang")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= DECISION).cast("int").alias("predicted"),
                         is_toxic(F.col("score"), F.col("lang"), model).alias("toxic"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every whole document under the recurrent model and under word counts."""
    return score_documents(read_table(spark, tables_dir, "documents"), in_fold(F.col("doc_id"), 7, 2))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with target weights takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "_mix.*")


MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def check_documents(docs: DataFrame) -> DataFrame:
    """Check received documents against the Merkle manifest of the stored ones.

    ``docs`` has the stored fields and ``received_n_chars``, the count that
    came with the document.  There is a tree for each language; digests are in
    lower-case hex, and ``proof_sha256`` is the hash of a document's siblings.
    """
    stored = [F.col(c) for c in MANIFEST_FIELDS]
    received = [F.col("received_n_chars") if c == "n_chars" else F.col(c) for c in MANIFEST_FIELDS]
    checked = verify_rows(docs, "lang", ["doc_id"], stored, received)
    proof = F.sha2(F.array_join(F.transform("proof", hex_text), ""), 256)
    return checked.select("doc_id", *[hex_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")], proof.alias("proof_sha256"),
                          hex_text(F.col("folded_root")).alias("folded_root"), (F.col("folded_root") == F.col("root")).alias("verified"))


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and report what can be read back from the result.

    ``turns_sha256`` is of every turn's role and text, each with a line end
    behind it; ``loss_chars`` and ``loss_sha256`` are of the texts to learn.
    """
    formatted = format_conversations(conversations.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    read = formatted.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
                            F.array_join(learned_texts(F.col("formatted"), F.col("loss")), "").alias("learned"), F.size("attachments").alias("n_attachments"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars", "n_attachments")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sound embedding on the first 32 principal components, scaled to variance one; a row for each component."""
    points = read_table(spark, tables_dir, "embeddings").select("vec_id", fixed_point(F.col("embedding")).alias("x"))
    points = staged(points.where("x IS NOT NULL"), "fixed-point")
    fit = fit_whitening(points.select("x"))
    if fit is None:
        return local_frame(spark, [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances]).cast("array<double>")
    rows = whiten(points, fit).select(F.col("key").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(identity_error(points.select("x"), fit)).alias("identity_error"))
