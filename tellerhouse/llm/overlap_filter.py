"""Exact set similarity join across connected components, without enumerating all pairs.

Uses the prefix and positional filters of Xiao, Wang, Lin and Yu (2008). With elements sorted from rare to common, the
overlap of two sets is bounded by the shorter suffix from their first shared element. Boilerplate is common, so it
sorts last and yields no candidates among sets with enough unique content. An XOR bitmap filter then prunes most false
positives (Sandes, Teodoro and Melo, 2020): the bitmaps' Hamming distance is a lower bound on the symmetric difference.

In a large cluster of loosely similar sets, every pair passes these filters, so the sets sharing an element are used as
pivots in rounds. Connected sets are never compared again, and the first round connects most of such a cluster.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.llm.runtime import store, uniform_hash
from tellerhouse.llm.union_find import find_connected_components, with_component_id
from tellerhouse.operators.joins import join_dimension, join_dimension_salted
from tellerhouse.operators.skew import Salting
from tellerhouse.sources.scratch import delete_materialized

_BITMAP_COLUMNS = [f"bits_{index}" for index in range(4)]
_ENTRY_COLUMNS = (
    "element",
    "doc_id",
    "size",
    "remaining",
    "contested",
    *_BITMAP_COLUMNS,
)
_INITIAL_CANDIDATE_LIMIT = 2
_CANDIDATE_GROWTH_FACTOR = 32


def _build_prefix_index(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Index each set's prefix: its cross-component elements with enough ``remaining`` to reach the threshold.

    Only cross-component elements can contribute to a new edge. Each row also holds their per-set count and bitmap.
    """
    size = F.size("elements").cast("long").alias("size")
    members = sets.select(
        "doc_id", "component_id", size, F.explode("elements").alias("element")
    )
    spans_components = F.min("component_id") < F.max("component_id")
    shared_elements = store(
        members.groupBy("element")
        .agg(F.when(spans_components, F.count("*")).alias("sets"))
        .dropna()
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("sets"), "element")
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_index = F.pmod(F.hash("element"), F.lit(64 * len(_BITMAP_COLUMNS)))
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    summary_columns = {
        "remaining": F.row_number().over(frequency_window).cast("long"),
        "contested": F.count("*").over(full_window),
        **{
            name: F.bit_xor(F.when(word_index == i, mask).otherwise(0)).over(
                full_window
            )
            for i, name in enumerate(_BITMAP_COLUMNS)
        },
    }
    prefixes = store(
        join_dimension(members, shared_elements, "element", "inner")
        .withColumns(summary_columns)
        .filter(100 * F.col("remaining") >= threshold_pct * F.col("size"))
        .select(*_ENTRY_COLUMNS)
    )
    delete_materialized(shared_elements)
    return prefixes


def _can_be_pivot(threshold_pct: int) -> Column:
    """Check that enough elements remain to match a set of equal or larger size. Every edge has such an endpoint."""
    return (100 + threshold_pct) * F.col("remaining") >= 2 * threshold_pct * F.col(
        "size"
    )


def _find_unresolved_entries(
    entries: DataFrame, groups: DataFrame, salting: Salting, threshold_pct: int
) -> DataFrame:
    """Return the index entries for elements that could still connect two groups.

    ``in_largest`` flags entries in the element's largest group. ``is_central`` flags the pivot with the highest
    fraction of its set remaining, which is the most likely to match other entries. ``crowd`` estimates the number of
    comparisons per entry if all pivots were processed in one round.
    """
    with_components = with_component_id(
        entries.select(*_ENTRY_COLUMNS), "doc_id", groups
    )
    centrality = F.when(
        _can_be_pivot(threshold_pct),
        F.struct(F.col("remaining") / F.col("size"), "doc_id"),
    )
    element_stats = store(
        with_components.groupBy("element", "component_id")
        .agg(
            F.count("*").alias("sets"),
            F.count(centrality).alias("pivots"),
            F.max(centrality).alias("centrality"),
        )
        .groupBy("element")
        .agg(
            F.max_by("component_id", "sets").alias("largest"),
            F.least(F.sum("sets") - F.max("sets"), F.sum("pivots")).alias("crowd"),
            F.max("centrality")["doc_id"].alias("central"),
        )
        .filter("crowd > 0 AND central IS NOT NULL")
    )
    extra_exprs = (
        "component_id = largest AS in_largest",
        "crowd",
        "doc_id = central AS is_central",
    )
    unresolved = store(
        join_dimension_salted(
            with_components, element_stats, salting, "inner"
        ).selectExpr(*with_components.columns, *extra_exprs)
    )
    delete_materialized(element_stats)
    return unresolved


def _generate_candidate_pairs(
    pivots: DataFrame, entries: DataFrame, threshold_pct: int
) -> DataFrame:
    """Pair pivots with candidate matches in other groups. An element's largest group is never joined to itself."""
    join_flags = F.when(F.col("in_largest"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
        for name in _BITMAP_COLUMNS
    )
    max_overlap = F.least(
        "a.remaining",
        "b.remaining",
        (F.col("a.contested") + F.col("b.contested") - hamming_distance) / 2,
    )
    return (
        pivots.alias("a")
        .join(
            entries.withColumn("in_largest", F.explode(join_flags)).alias("b"),
            ["element", "in_largest"],
        )
        .filter(F.col("a.component_id") != F.col("b.component_id"))
        .filter(
            (100 + threshold_pct) * max_overlap
            >= threshold_pct * (F.col("a.size") + F.col("b.size"))
        )
        .select("b.doc_id", F.col("a.doc_id").alias("other_id"))
        .distinct()
    )


def merge_similar_groups(
    sets: DataFrame,
    groups: DataFrame,
    threshold_pct: int,
    verify_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``groups`` until every pair of sets that meets the Jaccard threshold is in the same group.

    ``sets`` is a materialized table of ``doc_id``, its ``component_id`` in ``groups`` and distinct ``elements``.
    ``verify_pairs`` filters (``doc_id``, ``other_id``) pairs to true matches. Each round selects enough pivots for
    about ``candidate_limit`` comparisons per set and element, until every set has been a pivot or is resolved.
    """
    prefixes = _build_prefix_index(sets, threshold_pct)
    salting = Salting.for_rows(prefixes, "element")
    entries = _find_unresolved_entries(prefixes, groups, salting, threshold_pct)
    candidate_limit = _INITIAL_CANDIDATE_LIMIT
    while not entries.isEmpty():
        is_pivot = _can_be_pivot(threshold_pct) & (
            F.col("is_central")
            | (uniform_hash("doc_id") * F.col("crowd") < candidate_limit)
        )
        pairs = store(
            _generate_candidate_pairs(entries.filter(is_pivot), entries, threshold_pct)
        )
        edges = store(verify_pairs(pairs))
        merged_groups = find_connected_components(groups.union(edges))
        pending_entries = _find_unresolved_entries(
            entries.filter(~is_pivot), merged_groups, salting, threshold_pct
        )
        delete_materialized(entries, pairs, edges, groups)
        entries = pending_entries
        groups = merged_groups
        candidate_limit = candidate_limit * _CANDIDATE_GROWTH_FACTOR
    delete_materialized(prefixes, entries)
    return groups
