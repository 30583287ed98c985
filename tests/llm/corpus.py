"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Covers null and blank text, unusual Unicode, special tokens and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's 2026: DON'T panic!!! we'll see, they've gone",
    "e\u0301 \u00e9 \u0301 J\u030c \u0130stanbul \u039f\u0394\u039f\u03a3 Stra\u00dfe",
    "no\u00a0break\u2003em\u0085next\u2028line \x1c\x00 zero\u200bwidth",
    "\U0001f600\U0001f3fd \u4f60\u597d \u0928\u092e\u0938\u094d\u0924\u0947 \u0663\u00bd",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> </w>",
    "x" * 3000,
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "_salt bucket component_id count decoded digest entry group host ids kept lang_pred licenses n_words offset "
    "other_id part place position rank row score secrets shard start variant vector verdict word"
).split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) tuples."""
    return make_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add placeholder columns whose names collide with those the operators use."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    """Generate ``count`` random words of two to seven letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(count)]


def least_connected(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component, using label propagation."""
    component_ids, edges = {node: node for node in ids}, list(edges)
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
