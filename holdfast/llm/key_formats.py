"""Detect private keys and signed tokens by validating their structure."""

import base64
import json
import math
from collections.abc import Iterator

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the password-based encryption schemes (PKCS #5 and PKCS #12).
_ENCRYPTION_OID_PREFIXES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex(
    "2a864886f70d010c"
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# OpenPGP packet types and key packet versions (RFC 9580).
_SIGNATURE_PACKET, _SECRET_KEY_PACKET = 2, 5
_KEY_VERSIONS = b"\x04", b"\x05", b"\x06"

# Valid signature lengths in bytes for each algorithm in RFC 7518, RFC 8037 and RFC 8812.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], range(128, 1025, 64)
    ),
}


def from_base64(encoded: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = encoded.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except ValueError:
        return b""


def detect_private_key_type(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise None.

    Public keys and certificates are not secrets, so they return None.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_key_type(data.removeprefix(_OPENSSH_MAGIC))
        if data[:1] >= b"\x80":
            return _detect_openpgp_key_type(data)
        return _detect_der_key_type(_parse_der_sequence(data))
    except ValueError:
        return None


def count_jwt_parts(parts: list[str]) -> int:
    """Return how many leading dot-separated ``parts`` form a JWT: 3, 5 or 0.

    A signed token (JWS) has a header that names an algorithm and a signature of matching length.
    An encrypted token (JWE) has five parts, including a nonce and an authentication tag.
    """
    try:
        header = json.loads(from_base64(parts[0]))
    except (ValueError, RecursionError):
        return 0
    match header, [len(from_base64(part)) for part in parts[1:5]]:
        case {"alg": str(), "enc": str()}, [_, 12 | 16, _, 16 | 24 | 32]:
            return 5
        case {"alg": str(alg)}, [
            _,
            sig_length,
            *_,
        ] if sig_length in _SIGNATURE_BYTES.get(alg, ()):
            return 3
    return 0


def _parse_der_elements(data: bytes) -> list[tuple[int, bytes]]:
    """Parse all of ``data`` as consecutive DER elements and return (tag, content) pairs."""
    elements, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length & 0x80:
            num_length_bytes = length & 0x7F
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
            if length < 0x80:
                raise ValueError("a length is not in its shortest form")
        if offset + length > len(data):
            raise ValueError("an element is longer than what holds it")
        elements.append((tag, data[offset : offset + length]))
        offset += length
    return elements


def _parse_der_sequence(data: bytes) -> list[tuple[int, bytes]]:
    if not data or data[0] != _SEQUENCE:
        raise ValueError("not a sequence")
    [(_, content)] = _parse_der_elements(data)
    return _parse_der_elements(content)


def _detect_der_key_type(fields: list[tuple[int, bytes]]) -> str | None:
    tags = [tag for tag, _ in fields]
    values = [content for _, content in fields]
    integers = [int.from_bytes(content) for tag, content in fields if tag == _INTEGER]
    if (
        tags == [_INTEGER] * 9
        and integers[0] == 0
        and 1 < integers[1] == math.prod(integers[4:6])
    ):
        return "rsa_key"
    if (
        tags == [_INTEGER] * 6
        and integers[0] == 0
        and integers[2]
        and integers[1] % integers[2] == 1
    ):
        return "dsa_key"
    if (
        tags[:2] == [_INTEGER, _OCTETS]
        and integers[0] == 1
        and 20 <= len(values[1]) <= 66
    ):
        return "ec_key"
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTETS] and integers[0] <= 1:
        return (
            "pkcs8_key"
            if _parse_algorithm_oid(values[1])
            and len(_parse_der_elements(values[2])) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTETS] and _parse_algorithm_oid(values[0]).startswith(
        _ENCRYPTION_OID_PREFIXES
    ):
        return "encrypted_key"
    return None


def _parse_algorithm_oid(identifier: bytes) -> bytes:
    (tag, oid), *_ = _parse_der_elements(identifier)
    return oid if tag == _OBJECT_ID else b""


def _detect_openssh_key_type(data: bytes) -> str | None:
    """Match the OpenSSH layout: cipher, KDF, KDF options, key count, public keys, private section."""
    remaining = _skip_length_prefixed_strings(data, 3)
    num_keys = int.from_bytes(remaining[:4])
    return (
        "openssh_key"
        if num_keys and not _skip_length_prefixed_strings(remaining[4:], num_keys + 1)
        else None
    )


def _skip_length_prefixed_strings(data: bytes, count: int) -> bytes:
    """Skip ``count`` strings with 4-byte length prefixes and return the remaining bytes."""
    offset = 0
    for _ in range(count):
        offset += 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("a string is longer than what holds it")
    return data[offset:]


def _detect_openpgp_key_type(data: bytes) -> str | None:
    """Match a secret key packet followed only by complete packets, including a signature."""
    (first_type, first_body), *other_packets = _iter_openpgp_packets(data)
    is_signed = any(
        packet_type == _SIGNATURE_PACKET for packet_type, _ in other_packets
    )
    is_secret_key = first_type == _SECRET_KEY_PACKET and first_body.startswith(
        _KEY_VERSIONS
    )
    return "openpgp_key" if is_secret_key and is_signed else None


def _iter_openpgp_packets(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (type, body) for each packet, supporting both current and legacy header formats."""
    offset = 0
    while offset < len(data):
        tag_byte, length = data[offset : offset + 2]
        packet_type, num_length_bytes = tag_byte & 0x3F, 1
        if tag_byte < 0xC0:
            packet_type = tag_byte >> 2 & 0x0F
            num_length_bytes = 1 << (tag_byte & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + num_length_bytes])
        elif length == 0xFF:
            num_length_bytes = 5
            length = int.from_bytes(data[offset + 2 : offset + 6])
        elif length >= 0xC0:
            num_length_bytes = 2
            length = int.from_bytes(data[offset + 1 : offset + 3]) - 0xC000 + 192
        offset += 1 + num_length_bytes + length
        if tag_byte < 0x80 or offset > len(data):
            raise ValueError("not a whole packet")
        yield packet_type, data[offset - length : offset]
