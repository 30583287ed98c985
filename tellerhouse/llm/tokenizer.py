"""Word-by-word tokenization with a saved BPE vocabulary.

Words are delimited by ASCII whitespace. If a tokenizer drops whitespace, normalization, pre-tokenization and merging
never cross a word boundary, so a text's token ids are the concatenation of its words' ids.

Before merging, the tokenizer lowercases a word and splits it into pretokens (``parts``): runs of letters, runs of
punctuation, digits and contractions such as ``'ll``. Done per word, this costs more than the merges, so plain words
are pre-tokenized in Arrow, and ``Bank``, ``bank`` and ``bank,`` share one encoded pretoken. All other words, and all
words for a tokenizer with different rules, fall back to the full tokenizer pipeline.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tellerhouse.llm.arrays import (
    pack_binary_array,
    unpack_binary_array,
    lengths_to_offsets,
)

DEFAULT_FILE = "word_bpe_49k.json"
_WORDS_PER_CALL = 4096
_PRETOKEN_CACHE_SIZE = 400_000
_PRETOKENS_PER_CALL = 256

_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_END_OF_WORD_SUFFIX = "</w>"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Characters that are NFC-stable in any order, and that Arrow lowercases and classifies the same way as the tokenizer.
_PLAIN_WORD_PATTERN = (
    "^["
    "!-;=-~"  # ASCII except "<", which marks special tokens
    "\u00a1-\u012f\u0131-\u024f\u1e00-\u1eff"  # Latin except the dotted I, which lowercases to two characters
    "\u0388-\u03ce\u0400-\u0481\u05d0-\u05ea\u0621-\u064a"  # Greek, Cyrillic, Hebrew and Arabic
    "\u3041-\u3096\u30a1-\u30ff\u4e00-\u9fa5\uac00-\ud7a3"  # Kana, Han and Hangul
    "\u2010-\u2027\u20ac\u3001-\u3011\uff01-\uff5e"  # Punctuation, the euro sign and full-width forms
    "]+$"
)


def _byte_symbols() -> np.ndarray:
    """Map each byte to its byte-level BPE character: itself if printable, otherwise a code point from U+0100 up."""
    symbols = np.arange(256, dtype="<u2")
    non_printable = np.r_[:0x21, 0x7F:0xA1, 0xAD]
    symbols[non_printable] = 0x100 + np.arange(len(non_printable))
    return symbols


def _is_plain(words: pa.Array) -> pa.Array:
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)


def _encode_lists(lists: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Concatenate the packed token ids of each list's items. Items are deduplicated before calling ``encode``."""
    items = lists.flatten().dictionary_encode()
    content, offsets = unpack_binary_array(encode(items.dictionary).take(items.indices))
    return pack_binary_array(
        content, offsets[lengths_to_offsets(lists.value_lengths().to_numpy())]
    )


@lru_cache(maxsize=2)
def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _BpeModel:
    """A tokenizer's standalone BPE model, for input that is already normalized and pre-tokenized."""

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit(" ")
        self._symbols = _byte_symbols()
        vocab = tokenizer.get_vocab()
        self._ends_part = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_part[
            [
                token_id
                for token, token_id in vocab.items()
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        ] = True

    def encode(self, parts: pa.Array, id_type: np.dtype) -> pa.Array:
        """Return each pretoken's packed ids, encoding in batches and splitting the output at end-of-word tokens."""
        content, offsets = unpack_binary_array(parts)
        joined_text = (
            np.insert(self._symbols[content], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        batch_offsets = [
            *(offsets + np.arange(len(offsets)))[::_PRETOKENS_PER_CALL],
            len(joined_text),
        ]
        id_batches = []
        for start, end in zip(batch_offsets, batch_offsets[1:]):
            [encoding] = self._model.encode_batch_fast(
                [joined_text[start:end]], add_special_tokens=False
            )
            id_batches.append(np.array(encoding.ids, id_type))
        ids = np.concatenate(id_batches)
        return pack_binary_array(
            ids, np.r_[0, np.flatnonzero(self._ends_part[ids]) + 1]
        )


@lru_cache(maxsize=2)
def _load_bpe_model(definition: str) -> _BpeModel:
    return _BpeModel(_load_tokenizer(definition))


def _is_supported_tokenizer(definition: str) -> bool:
    """Check whether a tokenizer splits plain words as this module does and marks the last token of each pretoken."""
    config = json.loads(definition)
    model = config["model"]
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all("<" in token["content"] for token in config.get("added_tokens", []))
        and model.get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(
            chr(symbol) + end in model["vocab"]
            for symbol in _byte_symbols()
            for end in ("", _END_OF_WORD_SUFFIX)
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``tokenizers`` file, serialized with each task so that executors do not need the file."""

    definition: str
    size: int
    has_known_rules: bool = False

    @classmethod
    def from_file(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer, which must drop whitespace. Defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``."""
        source = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        definition = source.read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        phrase, *words = tokenizer.encode_batch_fast(
            [" one\n two", "one", "two"], add_special_tokens=False
        )
        if phrase.ids != words[0].ids + words[1].ids:
            raise ValueError(
                f"{source} keeps white space, so its words cannot be encoded apart from each other"
            )
        return cls(
            definition,
            max(tokenizer.get_vocab().values()) + 1,
            _is_supported_tokenizer(definition),
        )

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, parsed once per process."""
        return _load_tokenizer(self.definition)

    @property
    def id_type(self) -> np.dtype:
        """The narrowest dtype that fits every token id while leaving its maximum value unused."""
        return np.dtype("<u2" if self.size < 2**16 else "<u4")

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, packed as :attr:`id_type`."""
        return _encode_lists(self.split_words(words), self.encode_parts)

    def split_words(self, words: pa.Array) -> pa.Array:
        """Split each word into a list of pretokens. A word that needs the full tokenizer becomes a one-item list."""
        words = words.cast(pa.string())
        unsplit = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
        if not self.has_known_rules:
            return unsplit
        is_plain = _is_plain(words)
        lowered = pc.utf8_lower(words)
        needs_split = pc.and_not(is_plain, pc.utf8_is_alpha(lowered))
        spaced = pc.ascii_rtrim(
            pc.replace_substring_regex(
                lowered.filter(needs_split), _PRETOKEN_PATTERN, r"\0 "
            ),
            " ",
        )
        return pc.if_else(
            is_plain,
            pc.split_pattern(pc.replace_with_mask(lowered, needs_split, spaced), " "),
            unsplit,
        )

    def encode_parts(self, parts: pa.Array) -> pa.Array:
        """Return the packed token ids of each pretoken. ``parts`` must come from :meth:`split_words`."""
        if not self.has_known_rules:
            return self._encode_whole(parts)
        is_plain = _is_plain(parts).to_numpy(zero_copy_only=False)
        plain_ids = _load_bpe_model(self.definition).encode(
            parts.filter(is_plain), self.id_type
        )
        ids = pa.concat_arrays([plain_ids, self._encode_whole(parts.filter(~is_plain))])
        return ids.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_whole(self, words: pa.Array) -> pa.Array:
        packed = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            flat_ids = np.fromiter(chain.from_iterable(ids), self.id_type)
            packed.append(
                pack_binary_array(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        return pa.concat_arrays(packed)


class TextEncoder:
    """An in-process text encoder with an LFU cache of pretoken ids, counting each pretoken once per call."""

    def __init__(self, vocabulary: Vocabulary, capacity: int = _PRETOKEN_CACHE_SIZE):
        self._vocabulary = vocabulary
        self._capacity = capacity
        self._parts = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the start offset of each text. Texts must be non-null."""
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        content, offsets = unpack_binary_array(_encode_lists(words, self._encode_words))
        return (
            content.view(self._vocabulary.id_type),
            offsets // self._vocabulary.id_type.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        return _encode_lists(self._vocabulary.split_words(words), self._look_up)

    def _look_up(self, distinct_parts: pa.Array) -> pa.Array:
        # Build the hash table from the requested pretokens, which are far fewer than the cached ones.
        match_indices = pc.index_in(self._parts, distinct_parts)
        cache_indices = np.full(len(distinct_parts), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        cache_misses = distinct_parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._parts) + np.arange(
            len(cache_misses)
        )
        parts = pa.concat_arrays([self._parts, cache_misses])
        ids = pa.concat_arrays([self._ids, self._vocabulary.encode_parts(cache_misses)])

        use_counts = np.pad(self._uses, (0, len(cache_misses)))
        use_counts[cache_indices] += 1
        top_indices = np.sort(
            np.argpartition(-use_counts, min(self._capacity, len(use_counts) - 1))[
                : self._capacity
            ]
        )
        self._parts, self._ids, self._uses = (
            parts.take(top_indices),
            ids.take(top_indices),
            use_counts[top_indices],
        )
        return ids.take(cache_indices)


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Return the process-wide encoder, so that tasks reuse the pretoken cache warmed by earlier tasks."""
    return TextEncoder(vocabulary)
