"""Document fingerprints: sketches that tell how much of one text another one holds, however unequal their lengths.

A text's words are read in shingles of five, and every shingle hash below a fixed share of
the hash range is kept. So a fingerprint grows with its text, two fingerprints always sample
the same shingles, and the fingerprint of joined texts is that of their fingerprints. Short
texts would keep too few hashes: the smallest ones are kept in any case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transloom.llm.words import SPACED, U64, distinct, shingles_of, text_slices, words_of

#: One shingle hash in so many is kept.
ONE_IN = 8
#: Hashes that a text keeps at least, if it has them.
LEAST = 16

_BELOW = (1 << 63) // ONE_IN


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    kept = []
    for low, high, data, offsets in text_slices(texts):
        words = words_of(data, offsets, SPACED)
        values, _, cuts = shingles_of(words.hashes, words.offsets, shingle_words)
        values >>= U64(1)
        for i in range(high - low):
            own = distinct(values[cuts[i]:cuts[i + 1]])
            kept.append(own[:max(LEAST, int(np.searchsorted(own, U64(_BELOW))))])
    ends = np.cumsum([0] + [len(k) for k in kept])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate([np.zeros(0, U64), *kept]).astype(np.int64)))


def _sketcher(columns: int, shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 2000):
                part = batch.slice(low, 2000)
                made = [_fingerprints(part.column(1 + i), shingle_words) for i in range(columns)]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], ["row", *[f"f{i}" for i in range(columns)]])
    return sketch


def fingerprint_texts(docs: DataFrame, texts: dict[str, str], keep: list[str], shingle_words: int = 5) -> DataFrame:
    """``row`` (a struct of the columns ``keep``) and a fingerprint for each entry of ``texts``: name of the text column to that of its fingerprint.

    A fingerprint is an ascending array of hashes. Words are runs without white space, A-Z lower-cased. A text with
    fewer words than a shingle has one shingle; a null text or one without words has an empty fingerprint.
    Equal texts have equal fingerprints. Rows aren't compared or merged, and an empty table gives no rows.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row")
    wanted = docs.select(row, *[F.col(f"`{c}`").cast("string").alias(f"f{i}") for i, c in enumerate(texts)])
    schema = T.StructType([wanted.schema["row"], *[T.StructField(f"f{i}", T.ArrayType(T.LongType())) for i in range(len(texts))]])
    return wanted.mapInArrow(_sketcher(len(texts), shingle_words), schema).toDF("row", *texts.values())


def _reach(fingerprint: Column) -> Column:
    """Up to which hash a fingerprint is complete."""
    return F.when(F.size(fingerprint) < LEAST, F.lit((1 << 63) - 1)).otherwise(F.greatest(F.lit(_BELOW - 1), F.array_max(fingerprint)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds, 0 to 1.

    Null where no hash of ``a`` lies in the range that both fingerprints cover.
    """
    # Arrays of one value: Spark would work out the reach again for each hash, and the hashes in reach for each use.
    reach = F.array(F.least(_reach(a), _reach(b)))
    own = F.transform(reach, lambda most: F.filter(a, lambda h: h <= most))
    return F.transform(own, lambda o: F.try_divide(F.size(F.array_intersect(o, b)), F.size(o)))[0]


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the larger one holds, 0 to 1; equal fingerprints give 1, even empty ones."""
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(F.greatest(containment(a, b), containment(b, a)), F.lit(0.0)))


def merge_fingerprints(a: Column, b: Column) -> Column:
    """Fingerprint of two texts taken together, from theirs alone."""
    both = F.array_sort(F.array_union(a, b))
    return F.filter(both, lambda h, i: (h < _BELOW) | (i < LEAST))
