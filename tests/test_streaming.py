"""Streaming jobs: results equal the batch jobs, across stops, restarts and a
replayed micro-batch."""

import os

from pyspark.sql import functions as F

from table_checks import assert_rows_close, data_dir
from plinth.operators import tags as T
from plinth.plans.stream_jobs import train_and_save_classifiers
from plinth.sources.artist_export import ARTIST_COLUMNS, parse_artist_lines, reject_artist_lines
from plinth.sources.price_feed import with_price
from plinth.streaming import artist_ingest, comment_scoring, price_moments, tag_counts
from plinth.streaming.common import BatchFolderSink, latest_rows


def _write_chunks(df, folder, key, chunks, pieces):
    """Append the rows whose ``key`` falls in each chunk as separate files."""
    for i in chunks:
        part = df.where(F.pmod(F.xxhash64(F.col(key)), F.lit(pieces)) == i)
        part.coalesce(1).write.mode("append").parquet(folder)


def _replay_last_batch(checkpoint):
    """Forget that the last micro-batch was committed, as after a crash
    between writing its output and recording it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_tag_counts_survive_restart_and_replay(spark, scratch_dir):
    artists = spark.read.parquet(f"{data_dir('odd')}/artists.parquet")
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    _write_chunks(artists, src, "mbid", [0, 1], 4)
    tag_counts.run_tag_counts(spark, src, artists.schema, out, ckpt, max_files_per_trigger=1)
    _write_chunks(artists, src, "mbid", [2, 3], 4)
    tag_counts.run_tag_counts(spark, src, artists.schema, out, ckpt, max_files_per_trigger=1)
    _replay_last_batch(ckpt)
    tag_counts.run_tag_counts(spark, src, artists.schema, out, ckpt, max_files_per_trigger=1)
    got = tag_counts.current_tag_counts(spark, out).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, T.tag_counts(artists).collect()))


def test_price_totals_survive_restart_and_replay(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_dir('odd')}/price_lines.parquet")
    src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("src", "out", "ckpt"))
    _write_chunks(lines, src, "line_id", [0, 1, 2], 5)
    price_moments.run_price_moments(spark, src, lines.schema, out, ckpt, max_files_per_trigger=2)
    _write_chunks(lines, src, "line_id", [3, 4], 5)
    price_moments.run_price_moments(spark, src, lines.schema, out, ckpt, max_files_per_trigger=1)
    _replay_last_batch(ckpt)
    price_moments.run_price_moments(spark, src, lines.schema, out, ckpt)
    got = price_moments.current_moments(spark, out).collect()
    x = F.col("price")
    want = with_price(lines).agg(F.count(x), F.sum(x) / F.count(x),
                                 (F.sum(x * x) - F.sum(x) * F.sum(x) / F.count(x)) / F.count(x)).collect()
    assert_rows_close(got, want, rel=1e-9)


def test_price_totals_before_any_input(spark, scratch_dir):
    got = price_moments.current_moments(spark, os.path.join(scratch_dir, "none")).collect()
    assert [tuple(r) for r in got] == [(0, None, None)]


def test_artist_ingest_lands_each_line_once(spark, scratch_dir):
    lines = spark.read.parquet(f"{data_dir('odd')}/artist_lines.parquet")
    src, table, quarantine, ckpt = (os.path.join(scratch_dir, n)
                                    for n in ("src", "table", "quarantine", "ckpt"))
    _write_chunks(lines, src, "line_id", [0, 1], 3)
    artist_ingest.run_ingest(spark, src, table, quarantine, ckpt, max_files_per_trigger=1)
    _write_chunks(lines, src, "line_id", [2], 3)
    artist_ingest.run_ingest(spark, src, table, quarantine, ckpt, max_files_per_trigger=1)
    _replay_last_batch(os.path.join(ckpt, "rows"))
    artist_ingest.run_ingest(spark, src, table, quarantine, ckpt)
    got = artist_ingest.register_table(spark, "ingested_rows_test", table).collect()
    want = parse_artist_lines(lines).select(*ARTIST_COLUMNS).collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)
    bad = spark.read.parquet(quarantine).select("line_id", "reason").collect()
    assert sorted(map(tuple, bad)) == sorted(map(tuple, reject_artist_lines(lines)
                                                 .select("line_id", "reason").collect()))


def test_comment_scoring_equals_batch_scoring(spark, scratch_dir):
    tables = data_dir("sf0.001")
    comments = spark.read.parquet(f"{tables}/comments.parquet")
    models, src, out, ckpt = (os.path.join(scratch_dir, n) for n in ("models", "src", "out", "ckpt"))
    train_and_save_classifiers(spark, tables, models)
    _write_chunks(comments, src, "comment_id", [0], 2)
    comment_scoring.run_scoring(spark, src, models, out, ckpt, max_files_per_trigger=1)
    _write_chunks(comments, src, "comment_id", [1], 2)
    _replay_last_batch(ckpt)
    comment_scoring.run_scoring(spark, src, models, out, ckpt, max_files_per_trigger=1)
    # The sink folder holds one row per input row and label: no replayed batch landed twice.
    assert spark.read.parquet(out).count() == 6 * comments.count()
    got = comment_scoring.scored_comments(spark, out)
    featurizer, loaded = comment_scoring.load_classifiers(spark, models)
    want = comment_scoring.score_comments(comments, featurizer, loaded).dropDuplicates(
        ["comment_id", "label_name"])
    assert_rows_close(got.collect(), want.collect(), rel=1e-12)
    assert got.count() == 6 * comments.select("comment_id").distinct().count()


def test_folded_batches_keep_every_key(spark, scratch_dir):
    """A key last changed before the fold is still there, also when the
    folding batch is replayed, and older folders are no longer read."""
    root = os.path.join(scratch_dir, "folded")
    sink = BatchFolderSink(root, ["k"], ["v"], fold_every=3)
    now = {}
    for n in range(8):
        now |= {f"k{n}": n, "shared": n}
        for _ in range(2 if n == 3 else 1):
            sink(spark.createDataFrame([(f"k{n}", n), ("shared", n)], "k string, v int"), n)
        got = latest_rows(spark, root, ["k"], ["v"], "k string, v int", fold_every=3)
        assert dict(map(tuple, got.collect())) == now
    assert spark.read.parquet(f"{root}/batch_id=6").count() == 8
