import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tellerhouse.llm import queries
from tellerhouse.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from tellerhouse.llm.tables import read_corpus
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)


def compute_expected_pieces(vocabulary, rows, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            yield doc_id, start, len(piece), len(ids), piece.tobytes()


def get_sequence_lengths(pieces_df):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@given(st.lists(st.integers(1, 20)))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            index for index, load in enumerate(bin_loads) if load + sizes[item] <= 20
        )
        expected[item] = (bin_index, bin_loads[bin_index])
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, np.int64), 20))))
        == expected
    )


def test_packs_each_token_once_with_low_padding_overhead(spark, vocabulary):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(generate_random_words(rng, count))
            for count in [9000, *range(1, 200)]
        ),
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(3, "one")] * 100]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    pieces_df = pack_documents(
        docs_df, vocabulary, end_id=2, capacity=128, group_bytes=20_000
    )
    actual = collect_sorted_rows(
        pieces_df, "doc_id", "start", "length", "doc_tokens", "ids"
    )
    assert_rows_equal(actual, list(compute_expected_pieces(vocabulary, rows, 128)))
    lengths = get_sequence_lengths(pieces_df)
    assert max(lengths) == 128 and sum(lengths) > 0.97 * 128 * len(lengths)


def test_sequences_are_padded_unless_length_is_power_of_two(spark, vocabulary):
    pieces_df = pack_documents(
        make_documents_df(spark, [(1, "a " * 8), (2, "b " * 7), (3, None)]),
        vocabulary,
        2,
        capacity=12,
    )
    sequences = collect_sorted_rows(
        assemble_sequences(pieces_df, capacity=12, pad_id=7),
        "n_tokens",
        "piece_offsets",
        "ids",
    )
    actual = [
        (n_tokens, offsets, np.frombuffer(ids, "<u4").tolist())
        for n_tokens, offsets, ids in sequences
    ]
    assert actual == [(8, [0], [321] * 7 + [2]), (10, [0, 9], [320] * 8 + [2, 2, 7, 7])]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert (
        collect_sorted_rows(pack_documents(make_documents_df(spark, []), vocabulary, 2))
        == []
    )


def test_rejects_out_of_vocabulary_end_id(spark, vocabulary):
    with pytest.raises(ValueError, match="no id 70000"):
        pack_documents(make_documents_df(spark, []), vocabulary, 70_000)


def test_sample_checksums_match_reference(spark, sample_dir, vocabulary):
    rows = collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in compute_expected_pieces(vocabulary, rows, 4096)
    ]
    pieces_df = queries.sequence_packing(spark, sample_dir)
    assert Counter(
        collect_sorted_rows(
            pieces_df, "doc_id", "start", "length", "doc_tokens", "ids_crc32"
        )
    ) == Counter(expected)
    lengths = get_sequence_lengths(pieces_df)
    assert max(lengths) <= 4096 and len(lengths) <= sum(lengths) // 4096 + 2
