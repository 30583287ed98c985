"""Detect private keys and signed tokens by validating their structure.

Public keys, certificates, hashes and random data all fail these checks, even when they resemble private keys.
"""

import base64
import json
from dataclasses import dataclass
from typing import NamedTuple

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# Encoded OID arc 1.2.840.113549.1, the prefix of PKCS #5, #7 and #12 algorithm and content type identifiers.
_PKCS_ARC = bytes.fromhex("2a864886f70d01")
_MAX_NESTING = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"
_PGP_SECRET_KEY_TAG = 5
_PGP_VERSIONS = {4, 5, 6}
_PGP_ALGORITHMS = {1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28}
# Valid signature sizes in bytes for each JWT algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256": [64],
    "ES256K": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 2049)
    ),
}


class MalformedKeyError(ValueError):
    """Raised when the bytes do not match the key format being parsed."""


class KeyMatch(NamedTuple):
    """The type and size in bytes of a key found at the start of the input."""

    kind: str
    size: int


class _DerElement(NamedTuple):
    tag: int
    content: bytes
    children: list


@dataclass(frozen=True)
class EncodedBytes:
    """A lazily decoded byte view of hex (``bits=4``) or base64 (``bits=6``) digits, from offset ``start``."""

    digits: str
    start: int
    bits: int

    def __len__(self) -> int:
        return (len(self.digits) - self.start) * self.bits // 8

    def __getitem__(self, wanted: slice) -> bytes:
        aligned_start = wanted.start - wanted.start % 3
        digits = self.digits[self.digit_at(aligned_start) : self.digit_at(wanted.stop)]
        return (bytes.fromhex(digits) if self.bits == 4 else decode_base64(digits))[
            wanted.start - aligned_start :
        ]

    def digit_at(self, size: int) -> int:
        """Return the offset in ``digits`` at which the first ``size`` bytes end."""
        return self.start - (-8 * size // self.bits)


class _ByteReader:
    def __init__(self, data: bytes | EncodedBytes):
        self.data, self.position = data, 0

    def take(self, size: int) -> bytes:
        if self.position + size > len(self.data):
            raise MalformedKeyError("a length points beyond the end")
        self.position += size
        return self.data[self.position - size : self.position]

    def number(self, size: int) -> int:
        return int.from_bytes(self.take(size), "big")

    def prefixed(self) -> bytes:
        return self.take(self.number(4))


def decode_base64(text: str) -> bytes:
    """Decode unpadded standard or URL-safe base64, ignoring a trailing character that cannot form a byte."""
    decodable = text[:-1] if len(text) % 4 == 1 else text
    return base64.urlsafe_b64decode(decodable + "==")


def _parse_der_element(reader: _ByteReader, depth: int = 0) -> _DerElement:
    """Parse one DER element recursively. Child elements must fill their parent's content exactly."""
    tag, length = reader.number(1), reader.number(1)
    if depth > _MAX_NESTING or length == 0x80:
        raise MalformedKeyError("not DER")
    content = _ByteReader(
        reader.take(reader.number(length - 0x80) if length > 0x80 else length)
    )
    children = []
    while tag & _CONSTRUCTED and content.position < len(content.data):
        children.append(_parse_der_element(content, depth + 1))
    return _DerElement(tag, content.data, children)


def _starts_with_oid(element: _DerElement, *arcs: bytes) -> bool:
    """Return whether a sequence starts with an object identifier under one of the given arcs."""
    return any(
        first.tag == _OBJECT_ID and first.content.startswith(arcs)
        for first in element.children[:1]
    )


def _parse_der_key(reader: _ByteReader) -> str:
    if reader.data[0:1] != bytes([_SEQUENCE]):
        raise MalformedKeyError("not a sequence")
    fields = _parse_der_element(reader).children
    tags = [field.tag for field in fields]
    version = fields[0].content if tags[:1] == [_INTEGER] else None
    if version in (b"\0", b"\1") and tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if version == b"\0" and tags == [_INTEGER] * 6:
        return "dsa_key"
    if (
        version == b"\1"
        and tags[1:2] == [_OCTETS]
        and len(fields[1].content) >= 20
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_key"
    if (
        version in (b"\0", b"\1")
        and tags[1:3] == [_SEQUENCE, _OCTETS]
        and _starts_with_oid(fields[1], b"")
    ):
        return "pkcs8_key"
    if tags == [_SEQUENCE, _OCTETS] and _starts_with_oid(
        fields[0], _PKCS_ARC + b"\x05", _PKCS_ARC + b"\x0c"
    ):
        return "encrypted_key"
    if (
        version == b"\3"
        and tags[1:2] == [_SEQUENCE]
        and _starts_with_oid(fields[1], _PKCS_ARC + b"\x07")
    ):
        return "pkcs12_store"
    raise MalformedKeyError("DER, but no private key")


def _parse_openssh_key(reader: _ByteReader) -> str:
    if reader.take(len(_OPENSSH_MAGIC)) != _OPENSSH_MAGIC:
        raise MalformedKeyError("not an OpenSSH key")
    cipher = reader.prefixed()
    kdf_name = reader.prefixed()
    _ = reader.prefixed()
    key_types = [
        _ByteReader(reader.prefixed()).prefixed() for _ in range(reader.number(4))
    ]
    private = _ByteReader(reader.prefixed())
    if not (cipher and kdf_name and key_types) or (
        cipher == b"none" and private.take(4) != private.take(4)
    ):
        raise MalformedKeyError("the sections or check numbers are wrong")
    return "openssh_key"


def _parse_pgp_key(reader: _ByteReader) -> str:
    header = reader.number(1)
    if header == 0xC0 | _PGP_SECRET_KEY_TAG:
        length = reader.number(1)
        if length >= 192:
            length = (
                reader.number(4)
                if length == 255
                else 256 * (length - 192) + reader.number(1) + 192
            )
    elif header >> 2 == 0x20 | _PGP_SECRET_KEY_TAG:
        length = reader.number(1 << (header & 3))
    else:
        raise MalformedKeyError("not a secret-key packet")
    packet = _ByteReader(reader.take(length))
    version = packet.number(1)
    _ = packet.take(4)
    algorithm = packet.number(1)
    if version not in _PGP_VERSIONS or algorithm not in _PGP_ALGORITHMS or length < 64:
        raise MalformedKeyError("unknown version or algorithm")
    return "pgp_key"


def match_private_key(data: bytes | EncodedBytes) -> KeyMatch | None:
    """Match a private key at the start of ``data``: PKCS #1, #8 or #12, SEC 1, DSA, OpenSSH or OpenPGP."""
    for parse in (_parse_der_key, _parse_openssh_key, _parse_pgp_key):
        reader = _ByteReader(data)
        try:
            return KeyMatch(parse(reader), reader.position)
        except ValueError:
            continue
    return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether a JWT header is a JSON object whose ``alg`` is consistent with the signature size."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, [])
