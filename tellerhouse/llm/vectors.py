"""Helpers for reading embedding tables."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one row per non-null ``vec_id``, with ``embedding`` cast to an array of doubles as ``vector``.

    Vectors with a null or non-finite component become null. If an id has several valid vectors, the minimum is kept.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    per_id = embeddings.filter(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return per_id.agg(F.min(F.when(is_finite, vector)).alias("vector"))
