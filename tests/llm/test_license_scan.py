import random
import re
import string

import pytest

from tellerhouse.llm import queries
from tellerhouse.llm.license_scan import scan_licenses, compute_template_idf
from tellerhouse.llm.license_templates import MENTIONS, TEMPLATES, LicenseTemplate
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_scan(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + len(phrase.split())]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def collect_licenses(spark, texts):
    scanned_df = scan_licenses(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    return [row.licenses for row in scanned_df.collect()]


def test_base_mentions_match_brute_force(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        *PHRASES,
        *" ".join(PHRASES).split(),
        "CC BY-NC",
        "Apache License, Version 2.0",
        "LICEN\u017fE",
        "20",
    ]
    separators = [" ", " ", "\n", "_", "-", "\u00a0", ""]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n))
        for n in [*range(150), 20_000]
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (999, "cc by nc"),
        (999, "cc by nc"),
    ]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == [
        (doc_id, *brute_force_scan(text)) for doc_id, text in rows
    ]
    assert all(
        labels == base_labels and score == bool(base_labels)
        for *_, base_labels, labels, score in actual
    )


def test_each_template_matches_its_own_notice(spark):
    texts = [
        f"# Some code.\n# {template.notice.upper()} More." for template in TEMPLATES
    ]
    for template, matches in zip(
        TEMPLATES, collect_licenses(spark, texts), strict=True
    ):
        assert (*template, 1) in [
            (match.label, match.notice, match.score) for match in matches
        ]
        assert {match.label for match in matches} == {template.label}


def test_key_phrases_are_required_but_other_words_may_vary(spark):
    opening = "Redistribution and use in source and binary forms"
    closing = "are permitted provided that"
    texts = [
        f"{opening}{filler}{closing}" for filler in (", changed or not, ", " x " * 50)
    ]
    reworded, far_apart, truncated, swapped = collect_licenses(
        spark, [*texts, opening, f"{closing} {opening}"]
    )
    assert [(match.label, match.start, match.end) for match in reworded] == [
        ("bsd", 0, 15)
    ]
    assert 0 < reworded[0].score < 1
    assert truncated == far_apart == swapped == []


def test_rarer_words_have_higher_idf(spark):
    idf = compute_template_idf(
        make_documents_df(spark, enumerate(["the the MIT", "The", "the end", None])),
        MENTIONS,
    )
    assert idf[b"the"] < idf[b"mit"] < idf[b"apache"]


def test_empty_input_returns_no_rows(spark):
    assert collect_licenses(spark, []) == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        scan_licenses(
            make_documents_df(spark, []), [LicenseTemplate("vague", "some licence")]
        )
