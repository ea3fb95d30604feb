"""Apply a function of whole texts to every row, keeping the row's own columns apart."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def per_text(docs: DataFrame, kernel: Callable[[pa.Array], list[pa.Array]], result: str, keep: list[str] | None = None) -> DataFrame:
    """``row`` (a struct of the columns ``keep``, by default all) and the columns ``result`` that ``kernel`` gives for ``text``.

    ``kernel`` gets the texts of a batch and returns an array for each column. The
    struct keeps columns of the input from clashing with those of the result.
    """
    keep = docs.columns if keep is None else keep
    wanted = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text").cast("string").alias("text"))
    fields = T.StructType.fromDDL(result)
    schema = T.StructType([wanted.schema["row"], *fields])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                yield pa.RecordBatch.from_arrays([part.column("row"), *kernel(part.column("text"))], ["row", *fields.names])

    return wanted.mapInArrow(apply, schema)
