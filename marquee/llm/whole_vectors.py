"""Vectors with whole-number components, on which distances and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import kept

#: Components beyond this (after scaling) would not give exact sums in double precision.
LARGEST = 1 << 21


def whole_vectors(vectors: DataFrame, scale: int = 256, vector_col: str = "embedding") -> tuple[DataFrame, int, int]:
    """``(vec_id, label, vector)`` with components ``floor(scale * x)``, written once; their number and their length.

    Left out are rows whose vector is null, holds a null, non-finite or too large component
    (see ``LARGEST``), or has another length than the vector of the smallest id.
    """
    components = F.col(vector_col).cast("array<double>")
    sound = F.forall(components, lambda x: x.isNotNull() & (F.abs(x * scale) < LARGEST))  # NaN is larger than any number
    whole = F.transform(components, lambda x: F.floor(x * scale).cast("int"))
    rows = vectors.where(sound).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    rows = kept(rows, "whole_vectors")
    sizes = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("first"))
    chosen = sizes.orderBy("first", "length").first()
    if chosen is None:
        return rows, 0, 0
    return rows.where(F.size("vector") == chosen.length), chosen.n, chosen.length
