"""Test identity resolution against brute-force pairwise comparison. All names are fictional."""

import random
from collections import Counter
from itertools import combinations

from tellerhouse.analytics.identity import resolve_identities
from tests.builders import make_table_df
from tests.comparison import collect_sorted_rows

HEADER = "customer_id full_name city dob_year"


def is_within_one_edit(left, right):
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    return (
        left[1:] in (right, right[1:])
        or left == right[1:]
        or left == right[1::-1] + right[2:]
    )


def test_links_spelling_variants_and_transitive_matches(spark):
    rows = [
        ("C1", "Asha Devi Rao", "Pune", 1980),
        ("C2", "RAO,  Áshá Devi.", "pune ", 1980),
        ("C3", "Asha Dvei Rao", "Pun", 1980),
        ("C4", "Asha Dvei Raoo", "Pan", 1980),
        ("C4", "Mohan Lal", "Agra", 1990),
        ("C5", "Lal Mohan", "Agra", 1990),
        ("C6", "Asha Devi Rao", "Pune", 1981),
        ("C7", "Asha Devi Rao", "Agra", 1980),
        *[(customer_id, "Asha Devi Rao", "Pune", None) for customer_id in ("D1", "D2")],
        *[(customer_id, "42", "Pune", 1980) for customer_id in ("E1", "E2")],
        (None, "Asha Devi Rao", "Pune", 1980),
    ]
    singletons = [
        (customer_id, customer_id, 1)
        for customer_id in ("C6", "C7", "D1", "D2", "E1", "E2")
    ]
    result_df = resolve_identities(
        make_table_df(spark, "bank_customers", HEADER, rows + rows[:3])
    )
    assert (
        collect_sorted_rows(result_df)
        == [(f"C{i}", "C1", 5) for i in range(1, 6)] + singletons
    )


def test_matches_brute_force_edit_distance_clustering(spark, no_broadcast):
    rng = random.Random(12)

    def make_random_word():
        return "".join(rng.choices("abc", k=rng.randint(1, 4)))

    rows = [
        (f"C{i:03d}", make_random_word(), make_random_word(), rng.randrange(30))
        for i in range(300)
    ]
    labels = {row[0]: row[0] for row in rows}
    for left, right in combinations(rows, 2):
        if (
            left[3] == right[3]
            and is_within_one_edit(left[1], right[1])
            and is_within_one_edit(left[2], right[2])
        ):
            min_label, max_label = sorted((labels[left[0]], labels[right[0]]))
            labels = {
                customer_id: min_label if label == max_label else label
                for customer_id, label in labels.items()
            }
    cluster_sizes = Counter(labels.values())
    assert 50 < len(cluster_sizes) < 250
    result_df = resolve_identities(make_table_df(spark, "bank_customers", HEADER, rows))
    assert collect_sorted_rows(result_df) == [
        (customer_id, label, cluster_sizes[label])
        for customer_id, label in labels.items()
    ]
