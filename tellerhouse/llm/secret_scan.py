"""Detect and redact credentials in text.

Matches of three simple regex patterns are always reported. In addition, every long base64 or hex run is decoded, and
reported only if its bytes parse as a private key or signed token, or as text that contains one.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.key_formats import (
    EncodedBytes,
    decode_base64,
    is_signed_token,
    match_private_key,
)
from tellerhouse.llm.runtime import ship_library, sanitized_text

PATTERN_KINDS = ("assign", "access", "hex")
PLACEHOLDER = "[REDACTED]"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{16,}")
_LONG_HEX_PATTERN = re.compile(r"[0-9a-f]{24,}")

_BASE64_CHAR = "[A-Za-z0-9+/_-]"
# A line break, either literal or escaped inside a string, followed by the next line's indentation.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_ENCODED_RUN_PATTERN = re.compile(
    rf"(?:\\n|(?<!{_BASE64_CHAR}))({_BASE64_CHAR}{{40,}}(?:(?<={_BASE64_CHAR}{{40}}){_LINE_BREAK}{_BASE64_CHAR}+)*)"
)
_ENCODED_LINE_PATTERN = re.compile(rf"(?:{_LINE_BREAK})?({_BASE64_CHAR}+)")
_PADDING_PATTERN = re.compile("={0,2}")
_ASCII_PATTERN = re.compile(rb"[\x00-\x7F]*")
_JWT_PATTERN = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{14,})\.[\w-]*\.([\w-]{40,}))", re.ASCII
)
_MAX_ENCODING_DEPTH = 2
# Every span contains a match of this pattern, so texts without a match can skip the full scan.
_PREFILTER_PATTERN = rf"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{{24}}|{_BASE64_CHAR}{{40}}"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """The location of a secret as code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _find_pattern_spans(text: str, values_only: bool) -> Iterator[Span]:
    assignments = _ASSIGNMENT_PATTERN.finditer(text)
    group = 2 if values_only else 0
    yield from (
        Span("assign", *match.span(group))
        for match in assignments
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    yield from (
        Span("access", *match.span()) for match in _ACCESS_KEY_PATTERN.finditer(text)
    )
    yield from (
        Span("hex", *match.span()) for match in _LONG_HEX_PATTERN.finditer(text)
    )


def _scan_encoded_run(
    encoded: str, line_starts: list[int], max_depth: int
) -> Iterator[Span]:
    """Yield secret spans as offsets into ``encoded``. A key may start on any line, encoded text only on the first."""
    decoded = (
        _ASCII_PATTERN.match(decode_base64(encoded))[0].decode() if max_depth else ""
    )
    if nested_span := max(
        _find_confirmed_spans(decoded, max_depth - 1),
        key=lambda span: span.end,
        default=None,
    ):
        end = EncodedBytes(encoded, 0, 6).digit_at(nested_span.end)
        yield Span(nested_span.kind, 0, line_starts[bisect_left(line_starts, end)])
    end = 0
    for start in line_starts[:-1]:
        hex_start = start + 2 * encoded.startswith("0x", start)
        for data in (
            EncodedBytes(encoded, hex_start, 4),
            EncodedBytes(encoded, start, 6),
        ):
            if start >= end and (key := match_private_key(data)):
                end = data.digit_at(key.size)
                yield Span(key.kind, start, end)


def _find_confirmed_spans(
    text: str, max_depth: int = _MAX_ENCODING_DEPTH
) -> Iterator[Span]:
    for token in _JWT_PATTERN.finditer(text):
        if is_signed_token(*token.groups()):
            yield Span("signed_token", token.start(), token.end(2))
    for run in _ENCODED_RUN_PATTERN.finditer(text):
        lines = list(_ENCODED_LINE_PATTERN.finditer(text, *run.span(1)))
        line_starts = [0, *accumulate(len(line[1]) for line in lines)]
        for kind, start, end in _scan_encoded_run(
            "".join(line[1] for line in lines), line_starts, max_depth
        ):
            first_line = bisect_left(line_starts, start)
            last_line = bisect_left(line_starts, end) - 1
            padding = _PADDING_PATTERN.match(
                text, lines[last_line].start(1) + end - line_starts[last_line]
            )
            yield Span(kind, lines[first_line].start(1), padding.end())


def find_secrets(text: str, values_only: bool = False) -> list[Span]:
    """Return all secret spans sorted by start. Ties follow :data:`PATTERN_KINDS` order, with confirmed kinds last.

    An assignment's span starts at its name, or at its value if ``values_only`` is set.
    """
    return sorted(
        [*_find_pattern_spans(text, values_only), *_find_confirmed_spans(text)],
        key=lambda span: span.start,
    )


def _spans_per_text(texts: pa.Array, values_only: bool = False) -> Iterator[list[Span]]:
    scan_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return (
        find_secrets(text.as_py(), values_only) if needs_scan else []
        for text, needs_scan in zip(texts, scan_mask)
    )


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each span that :func:`find_secrets` finds in ``text``.

    - ``assign``: a password, secret, token or API key, from that name to the end of a value of six or more characters
    - ``access``: a cloud access key id
    - ``hex``: 24 or more lowercase hex digits
    - ``signed_token``, ``rsa_key``, ``pkcs8_key``, ``openssh_key`` and so on: confirmed by parsing their structure

    Spans of different kinds may overlap. Texts are scanned in full regardless of length, and null or empty texts have
    no spans. All rows and other columns are preserved; an existing ``secrets`` column is replaced. Requires no shuffle.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_spans_per_text(texts), _SPANS_TYPE)

    return docs.withColumn("secrets", find_secret_spans(sanitized_text()))


def _redact_spans(text: str, spans: list[Span], placeholder: str) -> str:
    segments, position = [], 0
    for span in spans:
        if span.start > position or not segments:
            segments.append(text[position : span.start])
        position = max(position, span.end)
    return placeholder.join([*segments, text[position:]])


def redact_secrets(docs: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
    """Replace each contiguous range of ``text`` covered by :func:`scan_secrets` spans with ``placeholder``.

    For assignments, only the value is redacted. All rows are preserved, and texts without secrets, including nulls,
    are unchanged.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, _spans_per_text(texts, values_only=True))
        redacted = (
            _redact_spans(text.as_py(), spans, placeholder) if spans else None
            for text, spans in text_spans
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", F.coalesce(redact_texts(sanitized_text()), "text"))
