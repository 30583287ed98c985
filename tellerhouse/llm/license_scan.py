"""Detect licence notices using a positional inverted index of their rarest words.

Each template is indexed by the few words of one key phrase that are rarest in the corpus. Each occurrence of those
words in a text votes for a candidate start position. When all of a template's postings agree on a start position,
its key phrases are verified there.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tellerhouse.llm.license_templates import TEMPLATES, LicenseTemplate
from tellerhouse.llm.runtime import ship_library, sanitized_text, with_struct_fields

_POSTINGS_PER_TEMPLATE = 3
# Maximum number of words that may be inserted or omitted between two key phrases.
_ALIGNMENT_TOLERANCE = 6
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
_DOC_COUNT_KEY = b""

_MATCH_FIELDS = {
    "label": pa.string(),
    "notice": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "licenses": pa.list_(pa.struct(_MATCH_FIELDS))}
)


def split_words(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class LicenseMatch(NamedTuple):
    """A matched notice, with the word span of its key phrases and a score for coverage of the full notice."""

    label: str
    notice: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class _Notice:
    """A tokenized template with its key phrases as word ranges. The phrase with the rarest word comes first."""

    template: LicenseTemplate
    words: list[bytes]
    phrases: list[range]

    @classmethod
    def parse(cls, template: LicenseTemplate, idf: Mapping[bytes, float]) -> "_Notice":
        words, phrases = [], []
        for part_index, part in enumerate(re.split(r"\{\{|}}", template.notice)):
            start = len(words)
            words += split_words(part.encode())
            if part_index % 2 and len(words) > start:
                phrases.append(range(start, len(words)))
        if not phrases:
            raise ValueError(f"The notice {template.notice!r} has no key phrase")
        return cls(
            template,
            words,
            sorted(phrases, key=lambda phrase: -max(idf[words[i]] for i in phrase)),
        )

    def locate(
        self, phrase: range, words: list[bytes], start: int, tolerance: int
    ) -> range | None:
        """Find the occurrence of a key phrase closest to its expected position in a notice beginning at ``start``."""
        for shift in sorted(range(-tolerance, tolerance + 1), key=abs):
            position = start + phrase.start + shift
            if (
                position >= 0
                and words[position : position + len(phrase)]
                == self.words[phrase.start : phrase.stop]
            ):
                return range(position, position + len(phrase))
        return None


class LicenseIndex:
    """An inverted index from rare words to the templates that contain them and their offsets in each."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], idf: Mapping[bytes, float]
    ):
        self._idf = idf
        self._notices = [
            _Notice.parse(template, idf) for template in dict.fromkeys(templates)
        ]
        self._postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for notice_id, notice in enumerate(self._notices):
            for offset in sorted(
                notice.phrases[0], key=lambda i: -idf[notice.words[i]]
            )[:_POSTINGS_PER_TEMPLATE]:
                self._postings[notice.words[offset]].append((notice_id, offset))
        self._posted = Counter(
            notice_id
            for postings in self._postings.values()
            for notice_id, _ in postings
        )

    def search(self, words: list[bytes]) -> list[LicenseMatch]:
        """Return all notice matches in a tokenized text, sorted by start position and then by template order."""
        matched_words = self._postings.keys() & words
        hit_counts = Counter(
            notice_id for word in matched_words for notice_id, _ in self._postings[word]
        )
        if not any(
            hits == self._posted[notice_id] for notice_id, hits in hit_counts.items()
        ):
            return []
        votes = Counter(
            (notice_id, position - offset)
            for position, word in enumerate(words)
            if word in matched_words
            for notice_id, offset in self._postings[word]
        )
        candidates = sorted(
            candidate
            for candidate, count in votes.items()
            if count == self._posted[candidate[0]]
        )
        matches = (
            self._verify(self._notices[notice_id], words, start)
            for notice_id, start in candidates
        )
        return sorted(filter(None, matches), key=lambda match: match.start)

    def _verify(
        self, notice: _Notice, words: list[bytes], start: int
    ) -> LicenseMatch | None:
        spans = [
            notice.locate(phrase, words, start, _ALIGNMENT_TOLERANCE * (i > 0))
            for i, phrase in enumerate(notice.phrases)
        ]
        if not all(spans):
            return None
        window_counts = Counter(
            words[
                max(start - _ALIGNMENT_TOLERANCE, 0) : start
                + len(notice.words)
                + _ALIGNMENT_TOLERANCE
            ]
        )
        matched_words = (Counter(notice.words) & window_counts).elements()
        score = math.fsum(map(self._idf.get, matched_words)) / math.fsum(
            map(self._idf.get, notice.words)
        )
        return LicenseMatch(
            *notice.template,
            min(span.start for span in spans),
            max(span.stop for span in spans),
            score,
        )


def _words_per_text(texts: pa.Array) -> Iterator[list[bytes]]:
    return (split_words(text.as_py()) for text in texts.cast(pa.binary()))


def compute_template_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each template word over all documents."""
    ship_library(docs.sparkSession)
    vocabulary = {
        word for template in templates for word in split_words(template.notice.encode())
    }

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = Counter({_DOC_COUNT_KEY: 0})
        for batch in batches:
            for words in _words_per_text(batch["text"]):
                doc_counts.update([_DOC_COUNT_KEY, *vocabulary.intersection(words)])
        yield pa.record_batch(
            {"word": list(doc_counts), "texts": list(doc_counts.values())}
        )

    partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
        count_documents, "word binary, texts long"
    )
    doc_counts = Counter(
        {
            bytes(word): count
            for word, count in partial_counts.groupBy("word").sum("texts").collect()
        }
    )
    return {
        word: 1 + math.log((1 + doc_counts[_DOC_COUNT_KEY]) / (1 + doc_counts[word]))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array of matches (``label``, ``notice``, ``start``, ``end``, ``score``).

    Positions are zero-based word offsets. A notice matches exactly where all its key phrases occur; corpus statistics
    only decide which words are indexed. ``score`` is the IDF-weighted fraction of the notice's words that are present.

    Texts are scanned without truncation. Null or empty texts have no words and no matches. All rows and other columns
    are preserved; existing ``n_words`` and ``licenses`` columns are overwritten. No text is shuffled.
    """
    index = LicenseIndex(templates, compute_template_idf(docs, templates))

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [(len(words), index.search(words)) for words in _words_per_text(texts)],
            _RESULT_TYPE,
        )

    return with_struct_fields(
        docs, find_notices(sanitized_text()), ["n_words", "licenses"]
    )
