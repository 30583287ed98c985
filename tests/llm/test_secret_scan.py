"""Secret scanning tests. All credentials are fake: the keys are structurally valid but contain random bytes."""

import base64
import hashlib
import random
import re
import textwrap

import pytest

from tellerhouse.llm import queries
from tellerhouse.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)

random_bytes = random.Random(8).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2, "big")
    )
    return bytes([tag]) + length + content


def prefixed(*parts):
    return b"".join(len(part).to_bytes(4, "big") + part for part in parts)


def encode_base64(data):
    return base64.b64encode(data).decode()


def make_jwt(header, signature_length):
    parts = (header.encode(), b'{"sub":"nobody"}', random_bytes(signature_length))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def find_confirmed_secrets(text):
    return [
        (kind, text[start:end])
        for kind, start, end in find_secrets(text)
        if kind not in PATTERN_KINDS
    ]


ED25519 = encode_der(0x30, encode_der(0x06, b"\x2b\x65\x70"))
PKCS = bytes.fromhex("2a864886f70d01")
KEYS = {
    "rsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *[encode_der(0x02, random_bytes(129)) for _ in range(8)],
    ),
    "dsa_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        *[encode_der(0x02, random_bytes(64)) for _ in range(5)],
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(0x02, b"\1"),
        encode_der(0x04, random_bytes(32)),
        encode_der(0xA0, encode_der(0x06, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30,
        encode_der(0x02, b"\0"),
        ED25519,
        encode_der(0x04, encode_der(0x04, random_bytes(32))),
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x06, PKCS + b"\x05\x0d")),
        encode_der(0x04, random_bytes(200)),
    ),
    "pkcs12_store": encode_der(
        0x30,
        encode_der(0x02, b"\3"),
        encode_der(
            0x30,
            encode_der(0x06, PKCS + b"\x07\x01"),
            encode_der(0x04, random_bytes(90)),
        ),
    ),
    "openssh_key": b"openssh-key-v1\0"
    + prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + prefixed(
        prefixed(b"ssh-ed25519", random_bytes(32)), b"same" * 2 + random_bytes(128)
    ),
    "pgp_key": b"\xc5\x58\x04" + random_bytes(4) + b"\x16" + random_bytes(82),
}
LOOKALIKES = {
    "public key": encode_der(0x30, ED25519, encode_der(0x03, random_bytes(33))),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, encode_der(0x02, random_bytes(9)), ED25519),
        ED25519,
        encode_der(0x03, random_bytes(65)),
    ),
    "truncated key": KEYS["rsa_key"][:-9],
    "wrong inner length": KEYS["pkcs8_key"].replace(
        ED25519, ED25519[:3] + b"\x09" + ED25519[4:]
    ),
    "random bytes": random_bytes(300),
    "plain text": b"nothing to see here, just some encoded words",
}


@pytest.mark.parametrize("kind", KEYS)
def test_keys_are_confirmed_in_every_encoding(kind):
    lines = textwrap.wrap(encode_base64(KEYS[kind]), 64)
    pem = "\n".join(["-----BEGIN KEY-----", *lines, "-----END KEY-----"])
    assert find_confirmed_secrets(pem) == [(kind, "\n".join(lines))]
    assert find_confirmed_secrets(pem.replace("\n", "\\n")) == [
        (kind, "\\n".join(lines))
    ]
    for encoded in (
        "".join(lines),
        "\r\n  ".join(lines),
        KEYS[kind].hex().upper(),
        encode_base64(pem.encode()),
    ):
        assert find_confirmed_secrets(f"\U0001f600 key={encoded}\nand more") == [
            (kind, encoded)
        ]


@pytest.mark.parametrize("name", LOOKALIKES)
def test_lookalikes_are_not_confirmed(name):
    assert (
        find_confirmed_secrets(
            f"{encode_base64(LOOKALIKES[name])} {LOOKALIKES[name].hex()}"
        )
        == []
    )


def test_keys_on_consecutive_lines_are_detected_separately():
    lines = [
        encode_base64(LOOKALIKES["random bytes"]),
        encode_base64(KEYS["pkcs8_key"]),
        encode_base64(KEYS["pkcs8_key"]),
    ]
    assert find_confirmed_secrets("\n".join(lines)) == [("pkcs8_key", lines[1])] * 2


def test_jwt_requires_header_algorithm_matching_signature_length():
    token = make_jwt('{"alg":"HS256","typ":"JWT"}', 32)
    assert find_confirmed_secrets(f"Bearer {token}.") == [("signed_token", token)]
    invalid_cases = [
        ('{"alg":"HS256"}', 33),
        ('{"typ":"JWT","x":1}', 32),
        ('{"alg":["HS256"]}', 32),
        ('{"alg":"HS256"', 32),
    ]
    assert (
        find_confirmed_secrets(" ".join(make_jwt(*case) for case in invalid_cases))
        == []
    )


def summarize_pattern_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*match.span(), 0)
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        (*match.span(), 1)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        (*match.span(), 2)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    spans.sort(key=lambda span: (span[0], span[2]))
    serialized_spans = ",".join(
        f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, end, kind in spans
    )
    return (
        *(serialized_spans.count(kind) for kind in PATTERN_KINDS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_pattern_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "PassWord=",
        "api_key",
        "ApiKey: ",
        "to\u212aen=",
        "\u017fecret=",
        "token",
    ]
    fragments += [
        "AKIA",
        "ABCD1234",
        "0123456789ab",
        " ",
        '"',
        "'",
        ":",
        "=",
        "abc",
        "\U0001f600",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=count)) for count in [*range(300), 100_000]),
    ]
    rows = [*enumerate(texts), (999, "secret=123456"), (999, "secret=123456")]
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = collect_sorted_rows(queries.secret_scan(spark, str(tmp_path)))
    assert actual == [
        (doc_id, *summarize_pattern_spans(text or "")) for doc_id, text in rows
    ]
    assert all(sum(row[column] for row in actual) for column in (1, 2, 3))


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    text = f'\U0001f600 API_KEY = "{"ab" * 12}" token=short'
    make_documents_df(spark, [(1, text)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:2:37,hex:13:37"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert collect_sorted_rows(queries.secret_scan(spark, str(tmp_path))) == [
        (1, 1, 0, 1, digest, serialized_spans)
    ]


def test_redaction_removes_all_secrets_and_preserves_other_text(spark):
    token = make_jwt('{"alg":"ES256"}', 64)
    expected_redactions = {
        f'token = "{"ab" * 20}" \u00e9 AKIA{"7" * 16}': 'token = "[REDACTED]" \u00e9 [REDACTED]',
        f"use {encode_base64(KEYS['ec_key'])} or {token}!": "use [REDACTED] or [REDACTED]!",
    }
    redacted_df = redact_secrets(
        with_conflicting_columns(
            make_documents_df(
                spark, enumerate([*expected_redactions, *EDGE_CASE_TEXTS])
            )
        )
    )
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == list(
        enumerate([*expected_redactions.values(), *EDGE_CASE_TEXTS])
    )
    assert scan_secrets(redacted_df).filter("size(secrets) > 0").isEmpty()


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(scan_secrets(redact_secrets(make_documents_df(spark, []))))
        == []
    )
