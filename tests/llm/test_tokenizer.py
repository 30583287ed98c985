"""Batch word encoding tests. All texts are synthetic, and the tokenizer config is modified intentionally."""

import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tellerhouse.llm.tokenizer import TextEncoder, Vocabulary
from tests.llm.corpus import generate_random_words


def assert_ids_match_reference(vocabulary, words):
    packed_ids = vocabulary.encode_words(pa.array(words)).to_pylist()
    actual = [np.frombuffer(ids, vocabulary.id_type).tolist() for ids in packed_ids]
    expected = vocabulary.tokenizer.encode_batch_fast(words, add_special_tokens=False)
    assert [
        word
        for word, ids, encoding in zip(words, actual, expected, strict=True)
        if ids != encoding.ids
    ] == []


@pytest.fixture
def tokenized(vocabulary, monkeypatch) -> list[str]:
    """Record every string passed to `Tokenizer.encode_batch_fast` during the test."""
    recorded_inputs = []
    original_encode = Tokenizer.encode_batch_fast

    def encode_spy(tokenizer, batch, **options):
        recorded_inputs.extend(batch)
        return original_encode(tokenizer, batch, **options)

    monkeypatch.setattr(Tokenizer, "encode_batch_fast", encode_spy)
    return recorded_inputs


def test_new_words_are_batch_encoded_once_regardless_of_case_and_punctuation(
    vocabulary, tokenized
):
    words = sorted(set(generate_random_words(random.Random(3), 1000)))
    encoder = TextEncoder(vocabulary)
    for text in (
        " ".join(f"{word} {word}," for word in words),
        " ".join(f"({word.title()})" for word in words),
    ):
        ids, _ = encoder.encode(pa.array([text]))
        assert (
            ids.tolist()
            == vocabulary.tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert len(tokenized) < 10
    assert sorted(" ".join(tokenized).split()) == ["(", ")", ",", *words]


def test_ids_match_reference_for_all_bmp_characters(vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x10000)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_ids_match_reference(
        vocabulary, [f"A{character}{character}!" for character in characters]
    )


def test_ids_match_reference_for_mixed_contractions_accents_and_special_tokens(
    vocabulary,
):
    fragments = [
        "",
        "'",
        "S",
        "ll",
        "e",
        "7",
        ".",
        "\u0301",
        "\u03a3",
        "\t",
        "\n",
        "</w>",
        "<|endoftext|>",
    ]
    assert_ids_match_reference(
        vocabulary, ["".join(parts) for parts in product(fragments, repeat=4)]
    )


@pytest.mark.parametrize("count", [0, 1, 255, 256, 257, 512])
def test_encodes_all_texts_for_any_batch_size(vocabulary, count):
    texts = ["".join(letters) for letters in product("abcdefgh", repeat=3)][:count]
    ids, offsets = TextEncoder(vocabulary).encode(pa.array(texts, pa.string()))
    expected = vocabulary.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    "alter",
    [
        lambda config: config["normalizer"]["normalizers"].pop(),
        lambda config: config["pre_tokenizer"]["pretokenizers"][0]["pattern"].update(
            Regex=r"\S+"
        ),
        lambda config: config["added_tokens"][0].update(content="[START]"),
        lambda config: config["model"].update(end_of_word_suffix=None),
        lambda config: config["model"].update(ignore_merges=True),
    ],
    ids=[
        "cased",
        "uncut",
        "plain-special-token",
        "unmarked-ends",
        "whole-tokens-first",
    ],
)
def test_respects_custom_tokenizer_config(vocabulary, tmp_path, alter):
    config = json.loads(vocabulary.definition)
    path = tmp_path / "altered.json"
    alter(config)
    path.write_text(json.dumps(config), encoding="utf-8")
    assert_ids_match_reference(
        Vocabulary.from_file(str(path)),
        ["Bank", "in", "bank,", "we'll", "26", "a[START]b", ""],
    )
