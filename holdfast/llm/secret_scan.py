"""Detect and redact secrets in document text.

Three regex patterns report likely secrets without validating them. In addition, every long base64
or hex run is decoded, and reported only if it parses as a private key or a signed token, or decodes
to text that contains a secret. Documents are scanned within their partitions, with no shuffle.

Null text is treated as empty and has no secrets. Text is never truncated, so scan time grows with
its length. Duplicate rows are scanned independently, other columns pass through unchanged, and
empty input produces empty output.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.key_formats import (
    from_base64,
    detect_private_key_type,
    count_jwt_parts,
)
from holdfast.llm.texts import make_text_udf, sanitised_text

PATTERN_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_LOWER_HEX = re.compile(r"[0-9a-f]{16,}")

_ARMOURED = re.compile(
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!-))++)-----END \1-----"
)
# Content to strip from an armoured key before decoding: headers, the checksum, and the quoting
# characters added around its lines in emails, comments and string literals.
_NON_KEY_CONTENT = re.compile(
    r"""(?<![\w-])[\w-]++: .*|(?<![\w+/=])=[\w+/]{4}|[\s"'\\>#*,]"""
)
_ESCAPED_LINE_END = re.compile(r"\\[nr]")
# Legacy PEM encryption declares the cipher and its IV, whose length is the cipher's block size.
_CIPHER_HEADER = re.compile(r"DEK-Info: [\w-]+,((?:[0-9A-Fa-f]{16}){1,2})")
_CANDIDATE_RUN = re.compile(r"[A-Za-z0-9+/_.-]{16,}={0,2}")
_JWT_CANDIDATE = re.compile(r"[A-Za-z0-9_.-]{40,}")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{24,}={0,2}")
_HEX = re.compile(r"(?:[0-9A-Fa-f]{2}){18,}+")


class SecretSpan(NamedTuple):
    """The kind and code point offsets of a detected secret, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add or replace ``secrets`` with the spans that ``find_secrets`` detects in ``text``."""
    find_secrets_udf = make_text_udf(
        find_secrets, "array<struct<kind string, start long, end long>>"
    )
    return docs.withColumn("secrets", find_secrets_udf(sanitised_text()))


def mask_secrets(docs: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share one mask.

    No rows are dropped, and text that is null or has no secrets is left unchanged.
    """

    def redact(text: str) -> str | None:
        segments, offset = [], 0
        for span in find_secrets(text):
            if span.start >= offset:
                segments.append(text[offset : span.start])
            offset = max(offset, span.end)
        return mask.join([*segments, text[offset:]]) if segments else None

    return docs.withColumn(
        "text", F.coalesce(make_text_udf(redact, "string")(sanitised_text()), "text")
    )


def find_secrets(text: str) -> list[SecretSpan]:
    """Return all secrets sorted by start offset. On ties, ``PATTERN_KINDS`` come first, in order.

    The validated kinds are ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``encrypted_key``,
    ``openssh_key``, ``openpgp_key``, ``web_token``, and ``encoded`` for base64- or hex-encoded
    text that contains a secret.
    """
    runs = [run.span() for run in _CANDIDATE_RUN.finditer(text)]
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
    )
    spans = [
        *(SecretSpan("assign", *match.span()) for match in assignments),
        *(
            SecretSpan("access", *match.span())
            for match in _find_matches_in_runs(runs, _ACCESS_KEY, text)
        ),
        *(
            SecretSpan("hex", *match.span())
            for match in _find_matches_in_runs(runs, _LOWER_HEX, text)
        ),
        *_find_validated_secrets(text, runs),
    ]
    return sorted(spans, key=lambda span: span.start)


def _find_matches_in_runs(
    runs: list[tuple[int, int]], pattern: re.Pattern, text: str
) -> Iterator[re.Match]:
    for start, end in runs:
        yield from pattern.finditer(text, start, end)


def _find_validated_secrets(
    text: str, runs: list[tuple[int, int]]
) -> Iterator[SecretSpan]:
    for match in _ARMOURED.finditer(text):
        if kind := _detect_armoured_key_type(_ESCAPED_LINE_END.sub("\n", match[2])):
            yield SecretSpan(kind, *match.span())
    for match in _find_matches_in_runs(runs, _JWT_CANDIDATE, text):
        parts, start = match[0].split("."), match.start()
        for i, part in enumerate(parts[:-2]):
            if count := count_jwt_parts(parts[i : i + 5]):
                yield SecretSpan(
                    "web_token", start, start + len(".".join(parts[i : i + count]))
                )
            start += len(part) + 1
    for pattern, decode in ((_BASE64, from_base64), (_HEX, bytes.fromhex)):
        for match in _find_matches_in_runs(runs, pattern, text):
            if kind := _detect_decoded_secret_type(decode(match[0])):
                yield SecretSpan(kind, *match.span())


def _detect_armoured_key_type(body: str) -> str | None:
    data = from_base64(_NON_KEY_CONTENT.sub("", body))
    if cipher := _CIPHER_HEADER.search(body):
        return (
            "encrypted_key" if data and len(data) % (len(cipher[1]) // 2) == 0 else None
        )
    return detect_private_key_type(data)


def _detect_decoded_secret_type(data: bytes) -> str | None:
    """Return the kind of secret in ``data``, if any. Decoding shrinks it, bounding the recursion."""
    if kind := detect_private_key_type(data):
        return kind
    try:
        nested_spans = find_secrets(data.decode())
    except UnicodeDecodeError:
        return None
    return "encoded" if any(span.kind != "hex" for span in nested_spans) else None
