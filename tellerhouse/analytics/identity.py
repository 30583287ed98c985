"""Entity resolution for customer records that refer to the same person.

Pairwise comparison is avoided by generating a match pattern for every possible single edit of a string. Two strings
share a pattern if and only if they are at most one edit apart.
"""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators import graph
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import materialize, delete_materialized

_WILDCARD = "*"


def normalize_text(column: str) -> Column:
    """Lowercase a text column, strip accents and non-letters, and sort its words. Return null if no words remain.

    Spark has no Unicode decomposition, so this uses a Python UDF. The UDF is a closure so that executors do not
    need this package installed.
    """

    def normalize(text: str | None) -> str | None:
        valid_chars = (
            c
            for c in unicodedata.normalize("NFD", (text or "").lower())
            if c.isalpha() or c == " "
        )
        return " ".join(sorted("".join(valid_chars).split())) or None

    @F.arrow_udf("string")
    def normalize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(normalize, texts.to_pylist()), pa.string())

    return normalize_udf(column)


def generate_edit_patterns(
    df: DataFrame, column: str, blocking_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct value with its exact-match ``pattern`` and the edit patterns it shares within its block.

    An edit pattern encodes an insertion or substitution as a wildcard, or a transposition as two adjacent characters
    in sorted order. Patterns are stored as SHA-256 digests, so their size does not depend on the text length.
    """
    distinct_values = df.select(*blocking_keys, column).distinct()
    text = F.col(column)
    position = F.col("place")
    wildcard = F.lit(_WILDCARD)
    char = text.substr(position, F.lit(1))
    next_char = text.substr(position + 1, F.lit(1))

    def apply_edit(num_replaced: int, *replacement: Column) -> Column:
        return F.concat(
            F.left(text, position - 1),
            *replacement,
            F.substr(text, position + num_replaced)
        )

    def hash_pattern(pattern: Column) -> Column:
        return F.unhex(F.sha2(F.concat_ws(",", *blocking_keys, pattern), 256))

    transposition = apply_edit(
        2, wildcard, F.least(char, next_char), F.greatest(char, next_char), wildcard
    )
    edits = F.array_distinct(
        F.array(apply_edit(0, wildcard), apply_edit(1, wildcard), transposition)
    )
    positions = distinct_values.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length(text) + 1))
    )
    patterns = positions.select(
        *distinct_values.columns,
        F.explode(F.transform(edits, hash_pattern)).alias("pattern")
    )
    # The alphabet size bounds the number of values per pattern, so this join has no hot key.
    shared = patterns.join(
        patterns.groupBy("pattern").count().filter(F.col("count") > 1),
        "pattern",
        "left_semi",
    )
    return distinct_values.withColumn("pattern", hash_pattern(text)).unionByName(shared)


def resolve_identities(records: DataFrame) -> DataFrame:
    """Map each distinct ``customer_id`` to its cluster's minimum ID (``person_id``) and ID count (``person_size``).

    Two records match if they have the same birth year and, after :func:`normalize_text`, their names and cities
    each differ by at most one insertion, deletion, substitution or adjacent transposition. Matches are transitive,
    so each cluster is a connected component.
    """
    valid_records = records.dropna(subset="customer_id")
    normalized_cols = [
        normalize_text(name).alias(name) for name in ("full_name", "city")
    ]
    normalized = materialize(
        valid_records.select("customer_id", "dob_year", *normalized_cols)
    )
    deduped = normalized.dropna().distinct()

    name_patterns = materialize(
        generate_edit_patterns(deduped, "full_name", ["dob_year"]).withColumnRenamed(
            "pattern", "name_pattern"
        )
    )
    name_keys = materialize(
        join_dimension(deduped, name_patterns, ["dob_year", "full_name"]).select(
            "customer_id", "city", "name_pattern"
        )
    )
    shared_name_patterns = (
        name_keys.groupBy("name_pattern").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        join_dimension(name_keys, shared_name_patterns, "name_pattern", "left_semi")
    )
    delete_materialized(normalized, name_patterns, name_keys)

    candidate_patterns = join_dimension(
        candidates, materialize(generate_edit_patterns(candidates, "city")), "city"
    )
    match_keys = candidate_patterns.select(
        "customer_id", F.concat("name_pattern", "pattern").alias("patterns")
    )
    components = graph.connected_components(
        graph.build_shared_attribute_edges(match_keys, "customer_id", "patterns")
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("person_id"), F.count("*").alias("person_size")
    )
    id_mapping = join_dimension(components, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return (
        valid_records.select("customer_id")
        .distinct()
        .join(id_mapping, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            "person_size",
        )
        .fillna(1, subset="person_size")
    )
