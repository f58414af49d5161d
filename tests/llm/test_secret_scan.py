"""Secret scanning tests. All keys, tokens and passwords are dummy values that grant no access."""

import base64
import hashlib
import json
import re
import textwrap

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, secret_scan
from holdfast.llm.key_formats import detect_private_key_type
from holdfast.llm.secret_scan import PATTERN_KINDS, find_secrets
from tests.llm.building import EDGE_CASE_TEXTS, make_documents, add_conflicting_columns


def encode_der(tag: int, *parts: bytes) -> bytes:
    size = len(content := b"".join(parts))
    length_bytes = size.to_bytes(max(1, (size.bit_length() + 7) // 8))
    return (
        bytes([tag] if size < 128 else [tag, 128 + len(length_bytes)])
        + length_bytes
        + content
    )


def integers(*numbers: int) -> bytes:
    return b"".join(encode_der(2, n.to_bytes(n.bit_length() // 8 + 1)) for n in numbers)


def encode_length_prefixed(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def make_token(header: dict, *sizes: int) -> str:
    parts = [json.dumps(header).encode(), *(b"\xfb" * size for size in sizes)]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def make_rsa_key(modulus: int) -> bytes:
    return encode_der(
        48, integers(0, modulus, 65537, 7**180, 3**160, 5**110, 11, 13, 17)
    )


RSA_KEY = make_rsa_key(3**160 * 5**110)
RSA_ALGORITHM = encode_der(
    48, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
KEYS = {
    "rsa_key": RSA_KEY,
    "dsa_key": encode_der(48, integers(0, 3**90 * 2**200 + 1, 3**90, 2, 5**99, 7**40)),
    "ec_key": encode_der(48, integers(1), encode_der(4, b"\xf1" * 32)),
    "pkcs8_key": encode_der(48, integers(0), RSA_ALGORITHM, encode_der(4, RSA_KEY)),
    "encrypted_key": encode_der(
        48,
        encode_der(48, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, RSA_KEY),
    ),
    "openssh_key": b"openssh-key-v1\0%b\0\0\0\1%b"
    % (
        encode_length_prefixed(b"none", b"none", b""),
        encode_length_prefixed(b"\xf1" * 51, b"\xf2" * 136),
    ),
    "openpgp_key": b"\xc5\xc0\x08\x04%b\xb4\x04name\x89\x00\x09%b"
    % (b"\xf1" * 199, b"\xf2" * 9),
}


def find_regex_spans(text: str) -> list[tuple]:
    assign_regex = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assign_regex, text)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def find_confirmed_secrets(text: str) -> list[tuple]:
    spans = (span for span in find_secrets(text) if span.kind not in PATTERN_KINDS)
    return [(kind, text[start:end]) for kind, start, end in spans]


FRAGMENTS = [
    "token",
    "SeCreT",
    "api_key",
    "to\N{KELVIN SIGN}en",
    "=",
    ": ",
    "'",
    '"',
    " ",
    "\n",
]
FRAGMENTS += ["AKIA", "ABCD1234", "deadbeef", "0a1", "😀", ".", "-"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span for span in find_secrets(text) if span.kind in PATTERN_KINDS
    ] == find_regex_spans(text)


@pytest.mark.parametrize("kind", KEYS)
def test_confirms_only_intact_keys_in_every_encoding(kind):
    key = KEYS[kind]
    lines = textwrap.wrap(encode_base64(KEYS[kind]), 40)
    pem_lines = ["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----"]
    pem_blocks = [line_end.join(pem_lines) for line_end in ("\n", r"\n")]
    for encoded in (encode_base64(key), key.hex(), key.hex().upper(), *pem_blocks):
        assert find_confirmed_secrets(f"é😀 {encoded} end") == [(kind, encoded)]
    for corrupted in (key[:-3], key + b"\xff"):
        assert (
            find_confirmed_secrets(f"{encode_base64(corrupted)} {corrupted.hex()}")
            == []
        )


def test_ascii_armor_allows_headers_and_checksum():
    def make_armored_block(label, *lines):
        return "\n".join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])

    block = make_armored_block(
        "PGP PRIVATE KEY BLOCK",
        "Comment: a-b",
        "",
        encode_base64(KEYS["openpgp_key"]),
        "=Ab+1",
    )
    assert find_confirmed_secrets(block)[0] == ("openpgp_key", block)
    headers = "Proc-Type: 4,ENCRYPTED", f"DEK-Info: AES-128-CBC,{'F1' * 16}", ""
    intact, truncated = (
        make_armored_block("RSA PRIVATE KEY", *headers, encode_base64(b"\xf1" * n))
        for n in (64, 60)
    )
    assert find_confirmed_secrets(f"{intact} {truncated}") == [
        ("encrypted_key", intact)
    ]


@pytest.mark.parametrize(
    "filler", ["a", "\\", "-a", "a.", " ", "=", "-----BEGIN A-----", "token="]
)
def test_scans_adversarial_texts_in_full(filler):
    text = (
        f"-----BEGIN A-----{filler * 100_000} -----END A----- {encode_base64(RSA_KEY)}"
    )
    assert find_confirmed_secrets(text) == [("rsa_key", encode_base64(RSA_KEY))]


def test_ignores_public_keys_and_keys_with_invalid_modulus():
    public_key = encode_der(
        48, RSA_ALGORITHM, encode_der(3, b"\0", encode_der(48, integers(3**160, 65537)))
    )
    assert (
        find_confirmed_secrets(
            f"{encode_base64(public_key)} {encode_base64(make_rsa_key(3**160 * 5**110 + 2))} {'word' * 30}"
        )
        == []
    )


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_parser_does_not_raise_on_corrupted_keys(key, offset, noise):
    assert detect_private_key_type(key[:offset] + noise + key[offset + 1 :]) in (
        *KEYS,
        None,
    )


def test_web_tokens_require_valid_header_and_matching_signature_length():
    signed = make_token({"alg": "HS256", "typ": "JWT"}, 20, 32)
    encrypted = make_token({"alg": "dir", "enc": "A256GCM"}, 0, 12, 40, 16)
    actual = find_confirmed_secrets(f"see.{signed}. Or {encrypted}")
    assert actual == [("web_token", signed), ("web_token", encrypted)]
    for header, size in [
        ({"alg": "HS256"}, 31),
        ({"alg": "none"}, 32),
        ({"alg": []}, 32),
    ]:
        assert find_confirmed_secrets(make_token(header, 20, size)) == []


def test_detects_secrets_in_nested_encodings():
    encoded = encode_base64(b"password=made-up-for-a-test".hex().encode())
    assert find_confirmed_secrets(
        f"{encoded} {encode_base64(b'nothing but a harmless sentence')}"
    ) == [("encoded", encoded)]


def test_redaction_masks_all_secrets_and_preserves_other_text(spark):
    secret_text = f"a token = '{'ab12' * 8}' b {encode_base64(RSA_KEY)}"
    filler = "word " * 200_000
    docs_df = add_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, secret_text, filler + secret_text]),
        "secrets",
    )
    masked_df = secret_scan.mask_secrets(docs_df.union(docs_df))
    masked_text = "a [REDACTED]' b [REDACTED]"
    assert masked_df.columns == docs_df.columns
    texts = [row.text for row in masked_df.orderBy("doc_id").collect()]
    assert (
        texts[::2]
        == texts[1::2]
        == [*EDGE_CASE_TEXTS, masked_text, filler + masked_text]
    )
    assert not any(row.secrets for row in secret_scan.with_secrets(masked_df).collect())
    assert secret_scan.with_secrets(make_documents(spark, [])).collect() == []


def test_report_matches_reference_regexes(spark, sample_dir, sample_documents):
    report = jobs.secret_report(spark, str(sample_dir)).collect()
    assert len(report) == len(sample_documents) and any(row.spans for row in report)
    for row in report:
        spans = find_regex_spans(sample_documents[row.doc_id]["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )
