"""JSON-lines export of per-run test results, read back with an explicit schema.

One document per run holds the run's totals and its ordered results. The
documents are written by executors (one file per partition) and read back with
the schema they were written with; the read-back is compared with what was
written, so a lossy export fails the job instead of passing silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_run_documents(runs: DataFrame, folder: str, verify: bool = True) -> DataFrame:
    """Write ``runs`` as JSON lines to ``folder`` and return them read back.

    ``folder`` must not exist yet. With ``verify``, the read-back rows are
    compared with the written rows (both sides hashed per row and compared as
    multisets with a join, no data is collected).
    """
    runs.write.mode("errorifexists").option("ignoreNullFields", "false").json(folder)
    back = runs.sparkSession.read.schema(runs.schema).json(folder)
    if verify:
        _check_same(runs, back)
    return back


def _row_hashes(df: DataFrame) -> DataFrame:
    h = F.sha2(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), 256)
    return df.select(h.alias("h")).groupBy("h").count()


def _check_same(written: DataFrame, back: DataFrame) -> None:
    a = _row_hashes(written).withColumnRenamed("count", "a")
    b = _row_hashes(back).withColumnRenamed("count", "b")
    diff = a.join(b, "h", "full").filter(
        F.col("a").isNull() | F.col("b").isNull() | (F.col("a") != F.col("b")))
    if not diff.isEmpty():
        raise ValueError("JSON documents read back differ from what was written")
