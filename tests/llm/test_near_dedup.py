import random
import re
import string
from itertools import combinations

import numpy as np
import pytest

from tellerhouse.crosscheck import build_crosscheck_sql
from tellerhouse.llm import near_dedup, queries
from tellerhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tellerhouse.llm.overlap_filter import merge_similar_groups
from tellerhouse.llm.shingles import super_min_hash
from tellerhouse.llm.union_find import find_connected_components
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    least_connected,
    generate_random_words,
    with_conflicting_columns,
)

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LINKS_SCHEMA = "node long, component_id long"
SETS_SCHEMA = "doc_id long, component_id long, elements array<long>"


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_dedup(texts):
    shingle_sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_CASE))
        shingle_sets.append(
            {
                " ".join(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
                if words
            }
        )
    ids = range(len(texts))
    component_ids = least_connected(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in ids
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate duplicates, a sliding-window chain, near-threshold edits, and texts with varying boilerplate overlap."""
    rng = random.Random(3)
    base, boilerplate, chain_words, long_doc = (
        generate_random_words(rng, count) for count in (150, 60, 500, 30_000)
    )
    edited = [
        [rng.choice(chain_words) if rng.random() < 0.025 else word for word in base]
        for _ in range(80)
    ]
    padded = [
        boilerplate + generate_random_words(rng, rng.randrange(3, 40))
        for _ in range(120)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 400, 10)]
    boundary_cases = [
        list("abcdefg"),
        list("abcdefgh"),
        list("klmnopqrs"),
        list("klmnopqrstu"),
    ]
    corpus = [
        " ".join(words)
        for words in (
            *edited,
            *padded,
            *chain,
            *boundary_cases,
            long_doc,
            long_doc[500:],
        )
    ]
    corpus += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "\u00c9t\u00e9",
        "\u00e9t\u00e9",
        *["the same words over and over"] * 130,
    ]
    return rng.sample(corpus, len(corpus))


def test_groups_match_brute_force(spark, texts, no_broadcast):
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df)
    ) == brute_force_dedup(texts)


def test_exact_filter_finds_all_duplicates_without_pivots(spark, texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "_PIVOTS_TRIED_FIRST", 0)
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    ) == brute_force_dedup(texts)


@pytest.mark.parametrize("pivots_tried_first", [0, 3])
def test_uses_at_most_one_python_worker_per_task(
    spark, written_plans, monkeypatch, pivots_tried_first
):
    monkeypatch.setattr(near_dedup, "_PIVOTS_TRIED_FIRST", pivots_tried_first)
    words = generate_random_words(random.Random(5), 60)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, [(1, " ".join(words)), (2, " ".join(words[1:]))])
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [(1, 1), (2, 1)]
    assert (
        max(
            len(re.findall("EvalPython|InArrow|InPandas", plan))
            for plan in written_plans
        )
        == 1
    )


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  b"),
        (8, None),
        (9, None),
        (None, "c"),
        (11, "d"),
        (11, "e"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (5, 8, 9, 11)
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_documents_df(spark, [])))
        == []
    )


def test_sample_matches_duckdb(spark, sample_dir):
    assert_matches_sql(
        queries.minhash_near_dedup(spark, sample_dir),
        build_crosscheck_sql("minhash_near_dedup"),
        sample_dir,
    )


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(2**64, size=3000, dtype=np.uint64)
    singleton_signatures = super_min_hash(elements.reshape(-1, 1), 64)
    assert (np.sort(singleton_signatures >> 40, axis=1) == np.arange(64)).all()
    sizes = (2, 50, 3000)
    signatures = super_min_hash([elements[:size] for size in sizes], 64)
    assert (
        signatures == [singleton_signatures[:size].min(axis=0) for size in sizes]
    ).all()


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(2**64, size=(1000, 40), dtype=np.uint64)
    estimates = (
        super_min_hash(unions[:, :35], 128) == super_min_hash(unions[:, 5:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.004)
    assert estimates.var() < 0.65 * 0.75 * 0.25 / 128


def test_avoids_all_pairs_comparison_for_boilerplate_and_near_duplicates(spark):
    rng, compared_pairs = random.Random(13), []
    sets = [{*range(70), *range(1000 * n, 1000 * n + 30)} for n in range(1, 200)]
    for n in range(200, 700):
        edit_count = rng.randrange(4, 18)
        sets.append(
            {
                *rng.sample(range(-100, 0), 100 - edit_count),
                *range(1000 * n, 1000 * n + edit_count),
            }
        )

    def verify_pairs(pairs_df):
        compared_pairs.extend(batch := collect_sorted_rows(pairs_df))
        return make_df(
            spark,
            LINKS_SCHEMA,
            [
                (src, dst)
                for src, dst in batch
                if meets_jaccard_threshold(sets[src], sets[dst])
            ],
        )

    singletons_df = make_df(
        spark, SETS_SCHEMA, [(n, n, list(elements)) for n, elements in enumerate(sets)]
    )
    groups_df = merge_similar_groups(
        singletons_df, make_df(spark, LINKS_SCHEMA, []), 75, verify_pairs
    )
    ids = range(len(sets))
    edges = [
        (src, dst)
        for src, dst in combinations(ids, 2)
        if meets_jaccard_threshold(sets[src], sets[dst])
    ]
    assert collect_sorted_rows(groups_df) == [
        (node, component_id)
        for node, component_id in least_connected(ids, edges).items()
        if node != component_id
    ]
    assert (
        min(map(min, compared_pairs)) >= 199 and len(compared_pairs) < 500 * 499 / 2 / 5
    )


@pytest.mark.parametrize("links_per_task", [20, 1000])
def test_single_task_and_distributed_union_find_match_reference(spark, links_per_task):
    rng = random.Random(4)
    ids = rng.sample(range(-500, 500), 160)
    edges = [
        *zip(ids[:40], ids[1:40]),
        *((ids[40], leaf) for leaf in ids[41:90]),
        (ids[0], ids[0]),
    ]
    edges += [tuple(rng.sample(ids[90:], 2)) for _ in range(30)]
    expected = sorted(
        (node, component_id)
        for node, component_id in least_connected(ids, edges).items()
        if node != component_id
    )
    assert (
        collect_sorted_rows(
            find_connected_components(
                make_df(spark, LINKS_SCHEMA, edges).repartition(4), links_per_task
            )
        )
        == expected
    )
