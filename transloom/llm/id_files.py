"""Files of range-coded token ids for a corpus, in ascending order of document id.

A folder holds one Parquet file per range of ids; each row is a segment: whole
documents one after the other, with their ids and lengths, and their token ids in
independently reset, checksummed blocks (see ``id_coder``). Spark commits and finds
the files, so any store that it can write to will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transloom.llm.id_coder import CodedIds, decode_ids, encode_ids
from transloom.llm.tokens import END_ID, encoder

#: Ids in a segment, but for a longer document.
SEGMENT_IDS = 1 << 22
_COLUMNS = ["file", "before", "doc_ids", "lengths", "n", "frequencies", "sizes", "checksums", "data"]
_SCHEMA = ("file int, before long, doc_ids array<long>, lengths array<long>, n long, frequencies binary, sizes array<int>, "
           "checksums array<long>, data binary")


def write_id_files(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Encode ``docs`` (``doc_id, text``) into the new folder ``path``; each document's ids end with id 1.

    A null or empty text is that id alone. Rows without ``doc_id`` come first; rows that share one follow each other.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, before, keys, run, size = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            coded = encode_ids(np.frombuffer(b"".join(run), "<u4"))
            row = [file, before, keys, [len(r) // 4 for r in run], *coded]
            return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, kinds)], _COLUMNS)

        kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.binary()]
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                for key, ids in zip(part.column("doc_id").to_pylist(), encoder(vocabulary)(part.column("text"))):
                    keys.append(key)
                    run.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        before, keys, run, size = before + size, [], [], 0
        if run:
            yield segment()
        encoder(vocabulary).forget()

    wanted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spread = F.xxhash64("text"), F.monotonically_increasing_id()  # rows that share an id may go to several files
    ordered = wanted.withColumns({"hash": spread[0], "row": spread[1]}).repartitionByRange("doc_id", "hash", "row").sortWithinPartitions("doc_id", "hash", "row")
    ordered.select("doc_id", "text").mapInArrow(encode, _SCHEMA).write.parquet(path)


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the folder: ``doc_id, start`` (ids of all documents before it), ``ids`` (little-endian unsigned 32-bit)."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                flat = decode_ids(CodedIds(*[row[c] for c in _COLUMNS[4:]])).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = np.concatenate([[0], ends[:-1]])
                for low in range(0, len(ends), 2000):
                    a, b = starts[low:low + 2000], ends[low:low + 2000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(row["doc_ids"][low:low + 2000], pa.int64()), pa.array(a + row["first"] + row["before"]),
                        pa.array([flat[4 * x:4 * y] for x, y in zip(a.tolist(), b.tolist())], pa.binary())], ["doc_id", "start", "ids"])

    segments = spark.read.schema(_SCHEMA).parquet(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    first = segments.groupBy("file").agg(F.sum("n").alias("n")).select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # One small row for each task that wrote a file: joined to the coded segments, so that no decoded id is shuffled.
    return segments.join(F.broadcast(first), "file").mapInArrow(decode, "doc_id long, start long, ids binary")
