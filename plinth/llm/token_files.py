"""Token files in patched frame-of-reference blocks.

A block holds 512 ids.  Its smallest id is subtracted, the rest is packed at
the bit width that fits all but the largest tenth, and the missing high bits
of those stand in an exception list behind the packed words.  A file holds

    blocks | footer arrays | length of the footer (8 bytes) | ``PFORIDS1``

where the footer has, in numpy's npz format, the byte start, minimum, width
and exception count of every block, and the identifier and length of every
document.  A block can thus be read alone.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.staging import staged
from plinth.llm.token_encoding import END, text_encoder
from plinth.session import new_work_dir

BLOCK, MAGIC, FITS = 512, b"PFORIDS1", 0.9
_LANES = 64
_BLOCKS_AT_ONCE = 2048


def _lanes(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of 64 values packed at ``width`` bits: its number, word and shift."""
    for i in range(_LANES):
        yield i, i * width // 64, i * width % 64


def pack_blocks(ids: np.ndarray) -> tuple[bytes, dict[str, np.ndarray]]:
    """Pack ids, in whole blocks but for the last; returns the bytes and the block table."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint64)
    values[:len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    low = values.min(1, initial=2**32 - 1)
    values = values - low[:, None]
    kth = int(FITS * (BLOCK - 1))
    fits = np.partition(values, kth, 1)[:, kth] if blocks else low
    width = np.ceil(np.log2(fits.astype(float) + 1)).astype(np.uint8)
    over = values >> width[:, None].astype(np.uint64)
    block, place = np.nonzero(over)
    exceptions = np.bincount(block, minlength=blocks).astype(np.uint16)
    sizes = BLOCK // 8 * width.astype(np.int64) + 6 * exceptions.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        lanes = np.ascontiguousarray((values[own] & np.uint64(2**w - 1)).reshape(-1, _LANES).T)
        words = np.zeros((w, lanes.shape[1]), "<u8")
        for i, word, shift in _lanes(w):
            words[word] |= lanes[i] << np.uint64(shift)
            if shift + w > 64:
                words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        packed = np.ascontiguousarray(words.T).view(np.uint8).reshape(len(own), -1)
        out[starts[own][:, None] + np.arange(packed.shape[1])] = packed
    if len(block):
        rank = np.arange(len(block)) - (np.cumsum(exceptions.astype(np.int64)) - exceptions)[block]
        at = starts[block] + BLOCK // 8 * width[block].astype(np.int64) + 6 * rank
        entry = np.concatenate([place.astype("<u2")[:, None].view(np.uint8),
                                over[block, place].astype("<u4")[:, None].view(np.uint8)], 1)
        out[at[:, None] + np.arange(6)] = entry
    return out.tobytes(), {"start": starts, "low": low.astype(np.uint32), "width": width, "exceptions": exceptions}


def unpack_blocks(data: np.ndarray, table: dict[str, np.ndarray]) -> np.ndarray:
    """The ids of the blocks in ``table``, whose starts are places in ``data``."""
    starts, width, exceptions = table["start"], table["width"].astype(np.int64), table["exceptions"].astype(np.int64)
    values = np.zeros((len(starts), BLOCK), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        packed = data[starts[own][:, None] + np.arange(BLOCK // 8 * w)]
        words = np.ascontiguousarray(packed.view("<u8").reshape(-1, w).T)
        lanes = np.empty((_LANES, words.shape[1]), np.uint64)
        for i, word, shift in _lanes(w):
            lanes[i] = words[word] >> np.uint64(shift)
            if shift + w > 64:
                lanes[i] |= words[word + 1] << np.uint64(64 - shift)
        values[own] = (lanes & np.uint64(2**w - 1)).T.reshape(len(own), BLOCK)
    if exceptions.any():
        block = np.repeat(np.arange(len(starts)), exceptions)
        rank = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
        entry = data[(starts[block] + BLOCK // 8 * width[block] + 6 * rank)[:, None] + np.arange(6)]
        place = np.ascontiguousarray(entry[:, :2]).view("<u2")[:, 0]
        high = np.ascontiguousarray(entry[:, 2:]).view("<u4")[:, 0].astype(np.uint64)
        values[block, place] |= high << width[block].astype(np.uint64)
    return (values + table["low"][:, None].astype(np.uint64)).astype("<u4").reshape(-1)


class TokenFileWriter:
    """Appends documents to a token file; holds about a million ids at a time."""

    def __init__(self, sink):
        self.sink, self.at, self.tables = sink, 0, []
        self.waiting, self.size = [], 0
        self.doc_ids, self.has_id, self.lengths = [], [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.doc_ids.append(doc_id or 0)
        self.has_id.append(doc_id is not None)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.size += len(ids) // 4
        if self.size >= BLOCK * _BLOCKS_AT_ONCE:
            self._flush(self.size // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for i in range(0, n, BLOCK * _BLOCKS_AT_ONCE):
            data, table = pack_blocks(ids[i:min(n, i + BLOCK * _BLOCKS_AT_ONCE)])
            table["start"] = table["start"] + self.at
            self.sink.write(data)
            self.at += len(data)
            self.tables.append(table)
        self.waiting, self.size = [ids[n:].tobytes()], len(ids) - n

    def close(self) -> int:
        """Write what is left and the footer; returns the number of ids."""
        self._flush(self.size)
        footer = io.BytesIO()
        np.savez(footer, doc_ids=np.array(self.doc_ids, np.int64), has_id=np.array(self.has_id, bool),
                 lengths=np.array(self.lengths, np.int64),
                 **{k: np.concatenate([t[k] for t in self.tables] or [np.zeros(0, np.int64)])
                    for k in ("start", "low", "width", "exceptions")})
        self.sink.write(footer.getvalue() + len(footer.getvalue()).to_bytes(8, "little") + MAGIC)
        return sum(self.lengths)


class TokenFile:
    """A token file's documents and, block by block, its ids."""

    def __init__(self, source):
        size = source.size()
        tail = source.read_at(16, size - 16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file, or cut short")
        length = int.from_bytes(tail[:8], "little")
        footer = np.load(io.BytesIO(source.read_at(length, size - 16 - length)))
        self.source, self.end = source, size - 16 - length
        self.doc_ids, self.has_id, self.lengths = footer["doc_ids"], footer["has_id"], footer["lengths"]
        self.table = {k: footer[k] for k in ("start", "low", "width", "exceptions")}

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` up to ``end``, reading only their blocks."""
        if start >= end:
            return np.zeros(0, "<u4")
        a, b = start // BLOCK, -(-end // BLOCK)
        table = {k: v[a:b] for k, v in self.table.items()}
        first = int(table["start"][0])
        last = int(self.table["start"][b]) if b < len(self.table["start"]) else self.end
        table["start"] = table["start"] - first
        data = np.frombuffer(self.source.read_at(last - first, first), np.uint8)
        return unpack_blocks(data, table)[start - a * BLOCK:end - a * BLOCK]

    def documents(self, ids_at_once: int = 1 << 20) -> Iterator[tuple[int | None, int, int, int]]:
        """(doc_id, place of its first id, number of ids, crc32 of the ids) of each document."""
        have, have_from = np.zeros(0, "<u4"), 0
        total, start = int(self.lengths.sum()), 0
        for doc_id, known, n in zip(self.doc_ids.tolist(), self.has_id.tolist(), self.lengths.tolist()):
            crc, at = 0, start
            while at < start + n:
                if at >= have_from + len(have):
                    have_from = at // BLOCK * BLOCK
                    have = self.ids(have_from, min(total, have_from + ids_at_once))
                end = min(start + n, have_from + len(have))
                crc = zlib.crc32(have[at - have_from:end - have_from].tobytes(), crc)
                at = end
            yield doc_id if known else None, start, n, crc
            start += n


def write_token_files(docs: DataFrame, tokenizer_json: str, folder: str | None = None) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order, one file for each range.

    Returns one row for each file: ``shard`` (its number in order), ``path``,
    ``n_documents``, ``n_tokens`` and ``first`` (the ids in earlier files).
    A task that is run again writes a new file, and only the file of the run
    that counted is listed.  ``folder`` must be on storage that all executors
    share; without one it is a new folder below the shared work folder.  Null
    identifiers come first, a null text is written as an empty one, and an
    empty table gives no file.
    """
    folder = folder or new_work_dir(docs.sparkSession, "token-files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, shard = text_encoder(tokenizer_json), None, TaskContext.get().partitionId()
        target, top = fs.FileSystem.from_uri(folder)
        path = f"ids-{shard:06d}-{uuid.uuid4().hex[:12]}.pfor"
        for batch in batches:
            if writer is None and batch.num_rows:
                target.create_dir(top, recursive=True)
                writer = TokenFileWriter(target.open_output_stream(f"{top}/{path}"))
            texts = (t.as_py() for t in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(texts)):
                writer.add(doc_id, ids + END)
        if writer:
            n = writer.close()
            writer.sink.close()
            yield pa.RecordBatch.from_pydict({"shard": [shard], "path": [path], "n_documents": [len(writer.lengths)], "n_tokens": [n]})

    files = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "shard long, path string, n_documents long, n_tokens long"))
    # One row for each file, so one task can add them up.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return staged(files, "token-file-list").select(
        "shard", F.concat(F.lit(folder + "/"), "path").alias("path"), "n_documents", "n_tokens",
        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` of every document."""
    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for path, first in zip(part["path"], part["first"]):
                source, name = fs.FileSystem.from_uri(path)
                with source.open_input_file(name) as file:
                    rows = pd.DataFrame(TokenFile(file).documents(), columns=["doc_id", "start", "n_tokens", "ids_crc32"])
                rows["start"] += first
                yield rows.astype({"doc_id": "Int64"})

    n = max(1, files.count())
    return (files.select("shard", "path", "first").repartitionByRange(n, "shard")
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
