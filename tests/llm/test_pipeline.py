import random

import numpy as np

import corpus_pipeline
from tellerhouse.sources.scratch import materialize
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import generate_random_words, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, vocabulary):
    rng = random.Random(11)
    clean_texts = [
        " ".join(generate_random_words(rng, 60, ("abcdef", "uvwxyz")[n % 2]))
        for n in range(30)
    ]
    rows = [
        (n, text, ("aa", "zz")[n % 2], "web", len(text))
        for n, text in enumerate(clean_texts)
    ]
    # The password is fake.
    secret_text = "face bead password: hunter22 cafe"
    long_text = " ".join(generate_random_words(rng, 9000, "abcdef"))
    edge_cases = {
        30: None,
        31: "",
        32: "404",
        33: clean_texts[0].upper(),
        34: f"{clean_texts[1]} zzz",
        35: secret_text,
    }
    edge_cases |= {36: long_text, None: "abc"}
    rows += [
        rows[2],
        *((doc_id, text, None, None, None) for doc_id, text in edge_cases.items()),
    ]

    results = [with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    docs_df, filtered_df, deduplicated_df, redacted_df, chunks_df = results

    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == docs_df.dtypes
    )
    assert collect_sorted_rows(docs_df.exceptAll(filtered_df), "doc_id") == [
        (30,),
        (31,),
        (32,),
    ]
    assert collect_sorted_rows(filtered_df.exceptAll(deduplicated_df), "doc_id") == [
        (None,),
        (2,),
        (33,),
        (34,),
    ]
    expected_texts = {
        **dict(enumerate(clean_texts)),
        35: "face bead password: [REDACTED] cafe",
        36: long_text,
    }
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in expected_texts.items()
    ]

    packed_ids = dict.fromkeys(expected_texts, b"")
    for doc_id, _, ids in collect_sorted_rows(chunks_df, "doc_id", "start", "ids"):
        packed_ids[doc_id] += ids
    for doc_id, text in expected_texts.items():
        expected_ids = [
            *vocabulary.tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]
        assert np.frombuffer(packed_ids[doc_id], "<u4").tolist() == expected_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
