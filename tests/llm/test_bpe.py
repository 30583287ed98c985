import hashlib
import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerhouse.llm import bpe, queries
from tellerhouse.llm.tables import read_corpus
from tellerhouse.llm.tokenizer import TextEncoder, Vocabulary
from tellerhouse.session import session_settings
from tests.builders import make_df
from tests.comparison import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_conflicting_columns,
)


def reference_encode(vocabulary, text):
    return vocabulary.tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_decode(vocabulary, ids):
    return vocabulary.tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("broadcast_words", [0, 40, 100_000])
def test_round_trip_matches_reference_for_any_broadcast_size(
    spark, vocabulary, no_broadcast, broadcast_words
):
    long_text = " ".join(generate_random_words(random.Random(1), 20_000, "abc"))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text]),
        (3, "one"),
        (3, "same id"),
        (None, "no id"),
        (None, "none either"),
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "700"}
    ):
        encoded_df = bpe.encode(
            with_conflicting_columns(make_documents_df(spark, rows)),
            vocabulary,
            broadcast_words,
        )
        actual = collect_sorted_rows(
            bpe.decode(encoded_df.withColumn("tokens", encoded_df["ids"]), vocabulary)
        )
    assert get_physical_plan(encoded_df).count("Exchange hashpartitioning") == 2
    expected = [(doc_id, reference_encode(vocabulary, text)) for doc_id, text in rows]
    assert_rows_equal(
        actual,
        [(doc_id, ids, reference_decode(vocabulary, ids)) for doc_id, ids in expected],
    )


def test_encode_does_not_explode_words(spark, vocabulary, written_plans):
    text = "to be " * 1000 + "or\nnot"
    encoded_df = bpe.encode(
        make_documents_df(spark, [(1, text)]), vocabulary, broadcast_words=2
    )
    assert collect_sorted_rows(encoded_df) == [(1, reference_encode(vocabulary, text))]
    assert "Generate" not in "".join([*written_plans, get_physical_plan(encoded_df)])


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = bpe.build_word_table(
        make_documents_df(spark, [(1, "to be or\nnot to be"), (2, "be")]), vocabulary
    )
    assert collect_sorted_rows(words_df, "word", "count") == [
        ("be", 3),
        ("not", 1),
        ("or", 1),
        ("to", 2),
    ]


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark, vocabulary):
    rows = [(1, [320, None, 99_999, -1, 321]), (2, None), (3, []), (3, [])]
    decoded_df = bpe.decode(
        with_conflicting_columns(make_df(spark, "id long, ids array<int>", rows)),
        vocabulary,
    )
    expected = [
        (1, "a</w> b</w>", "extra"),
        (2, "", "extra"),
        (3, "", "extra"),
        (3, "", "extra"),
    ]
    assert collect_sorted_rows(decoded_df, "id", "decoded", "position") == expected


def test_decode_ids_only_input_returns_only_text(spark, vocabulary):
    assert collect_sorted_rows(
        bpe.decode(make_df(spark, "ids array<int>", [([320, 321],)]), vocabulary)
    ) == [("a</w> b</w>",)]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_sorted_rows(
            bpe.decode(bpe.encode(make_documents_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.text() | st.sampled_from([" ", "\n", *EDGE_CASE_TEXTS[1:-1]])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_cached_per_word_encoding_matches_reference(vocabulary, texts):
    encoder = TextEncoder(vocabulary, capacity=3)
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [reference_encode(vocabulary, text) for text in texts]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="keeps white space"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_sample_digests_match_reference(spark, sample_dir, vocabulary):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = reference_encode(vocabulary, text)
        texts = " ".join(map(str, ids)), reference_decode(vocabulary, ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == expected
