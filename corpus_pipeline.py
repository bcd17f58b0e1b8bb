"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps.  All
but the last return the columns of ``docs``; the last places the token pieces
of what is left in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.boosted_rules import fit_quality_trees, quality_verdict
from plinth.llm.mixing import mixed_documents
from plinth.llm.packing import pack_pieces, token_pieces
from plinth.llm.simhash import near_duplicates
from plinth.llm.staging import staged
from plinth.llm.token_encoding import read_tokenizer
from plinth.llm.toxicity import fit_document_toxicity, is_toxic, toxicity_score
from plinth.session import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    trees = fit_quality_trees(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(quality_verdict(F.col("text"), trees)["kept"])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language."""
    model = fit_document_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(~is_toxic(toxicity_score(F.col("text"), model), F.col("lang"), model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest doc_id.

    Rows are told apart by a key of their own, as a doc_id may be null or
    repeated.  A row without doc_id stays only if its group has no other.
    """
    keyed = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_row").alias("row"))
    groups = near_duplicates(keyed.select(order.alias("doc_id"), "text"))
    first = groups.where(F.col("doc_id.row") == F.col("component_id.row")).select(F.col("doc_id.row").alias("_row"))
    return keyed.join(first, "_row", "left_semi").select(*[f"`{c}`" for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's share of the mix asks for."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every token piece in sequences of at most 1024 tokens."""
    pieces = token_pieces(docs, read_tokenizer(spark))
    pieces = staged(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return pack_pieces(pieces, ["doc_id", "piece"])


STAGES = [("quality rules", keep_good), ("toxicity", drop_toxic), ("near duplicates", drop_near_copies),
          ("source mix", mix), ("packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each from the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
