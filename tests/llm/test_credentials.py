"""Tests for secret scanning. All keys and tokens are fake, generated from random bytes."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.credentials import SECRET_PATTERNS, find_secrets
from starload.llm.key_formats import confirm
from starload.llm.spans import summarise_spans
from tests.llm.corpora import make_documents_df, make_texts_by_id, generate_text
from tests.support import to_multiset

random_bytes = random.Random(3).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def ascii_armor(label: str, data: bytes, headers: str = "", checksum: str = "") -> str:
    body = headers + textwrap.fill(b64(data), 64) + checksum
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"


def make_jwt(algorithm: str, signature_bytes: int) -> str:
    parts = [
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    ]
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def encode_ssh_strings(*parts: bytes) -> bytes:
    return b"".join(len(part).to_bytes(4) + part for part in parts)


RSA_KEY = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
RSA_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
PBES2_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d")), encode_der(0x30)
)
EC_KEY = encode_der(
    0x30,
    encode_der(2, b"\1"),
    encode_der(4, random_bytes(48)),
    encode_der(0xA1, encode_der(3, random_bytes(37))),
)
OPENSSH_HEADER = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + b"\0\0\0\1"
)
OPENSSH_HEADER += encode_ssh_strings(random_bytes(51), random_bytes(136))
OPENPGP_KEY = (
    b"\x95\x01\x00\x04"
    + random_bytes(255)
    + b"\xb4\x03Bob"
    + b"\xc2\xc0\x08"
    + random_bytes(200)
)
PEM_ENCRYPTION_HEADERS = (
    f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n"
)
PKCS8_PEM = ascii_armor(
    "PRIVATE KEY",
    encode_der(0x30, encode_der(2, b"\0"), RSA_ALGORITHM, encode_der(4, RSA_KEY)),
)
SECRETS = {
    ascii_armor("RSA PRIVATE KEY", RSA_KEY): "rsa_private_key",
    RSA_KEY.hex().upper(): "rsa_private_key",
    PKCS8_PEM: "pkcs8_private_key",
    PKCS8_PEM.replace("\n", "\\n"): "pkcs8_private_key",
    b64(PKCS8_PEM.encode()): "pkcs8_private_key",
    b64(
        encode_der(0x30, PBES2_ALGORITHM, encode_der(4, random_bytes(64)))
    ): "encrypted_private_key",
    b64(
        encode_der(
            0x30,
            encode_der(2, b"\0"),
            *(encode_der(2, random_bytes(20)) for _ in range(5)),
        )
    ): "dsa_private_key",
    textwrap.fill(b64(EC_KEY), 64): "ec_private_key",
    ascii_armor("OPENSSH PRIVATE KEY", OPENSSH_HEADER): "openssh_private_key",
    b64(
        json.dumps({"kty": "oct", "k": b64(random_bytes(32))}).encode()
    ): "private_web_key",
    ascii_armor(
        "PGP PRIVATE KEY BLOCK", OPENPGP_KEY, "Version: 1\n\n", "\n=AbCd"
    ): "openpgp_private_key",
    ascii_armor(
        "RSA PRIVATE KEY", random_bytes(608), PEM_ENCRYPTION_HEADERS
    ): "encrypted_private_key",
    make_jwt("HS256", 32): "signed_token",
    make_jwt("RS256", 256): "signed_token",
}
NON_SECRETS = [
    ascii_armor("RSA PRIVATE KEY", random_bytes(600)),
    ascii_armor("RSA PRIVATE KEY", RSA_KEY[:-1]),
    ascii_armor("RSA PRIVATE KEY", RSA_KEY[:8] + b"\x41" + RSA_KEY[9:]),
    ascii_armor("OPENSSH PRIVATE KEY", OPENSSH_HEADER[:-3]),
    ascii_armor(
        "PUBLIC KEY", encode_der(0x30, RSA_ALGORITHM, encode_der(3, random_bytes(140)))
    ),
    ascii_armor("PGP PRIVATE KEY BLOCK", OPENPGP_KEY[:-1]),
    ascii_armor("PGP PUBLIC KEY BLOCK", b"\x99" + OPENPGP_KEY[1:]),
    ascii_armor("RSA PRIVATE KEY", random_bytes(600), PEM_ENCRYPTION_HEADERS),
    b64(random_bytes(300)),
    b64(generate_text(1, 30).encode()),
    make_jwt("HS256", 31),
    make_jwt("none", 32),
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_summary(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialised_spans = ",".join(label for *_, label in spans)
    counts = [
        sum(kind_index == target_index for _, kind_index, _ in spans)
        for target_index in range(3)
    ]
    return *counts, sha256(serialised_spans.encode()).hexdigest(), serialised_spans, 0


def test_secret_patterns_match_regex_reference(spark):
    rng = random.Random(4)
    fragments = [
        *(
            "Token = ",
            'API_KEY":"',
            "passwd:",
            "ſecret=",
            "AKIA",
            "EXAMPLE",
            "0123abcd",
            "ab-+/",
        ),
        *("😀", " ", "\n", "'"),
    ]
    texts = make_texts_by_id(
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    )
    docs = make_documents_df(spark, texts)
    summary = summarise_spans(docs, find_secrets(docs), list(SECRET_PATTERNS))
    assert to_multiset(summary) == to_multiset(
        (doc_id, *reference_summary(text)) for doc_id, text in texts.items()
    )


def test_confirms_only_parseable_secrets_with_exact_spans(spark):
    long_prefix = "A" * 500_000 + " " + generate_text(5, 50_000)
    texts = make_texts_by_id(
        f"😀 before {value}\nafter it" for value in [*SECRETS, *NON_SECRETS]
    )
    texts[100] = f"{long_prefix} {PKCS8_PEM}"
    spans = find_secrets(make_documents_df(spark, texts)).filter("confirmed").collect()
    actual = [(texts[span.doc_id][span.start : span.end], span.kind) for span in spans]
    assert to_multiset(actual) == to_multiset(
        [*SECRETS.items(), (PKCS8_PEM, "pkcs8_private_key")]
    )


def test_detects_unarmored_keys_at_any_line_width_and_indentation(spark):
    def wrap_text(text: str, width: int, line_break: str) -> str:
        return line_break.join(
            text[start : start + width] for start in range(0, len(text), width)
        )

    layouts = [
        (32, "\n"),
        (48, "\r\n"),
        (64, "\n    "),
        (76, "\n\t"),
        (7, " \n  "),
        (1, "\n"),
    ]
    keys = {
        RSA_KEY.hex(): "rsa_private_key",
        b64(EC_KEY): "ec_private_key",
        b64(OPENSSH_HEADER): "openssh_private_key",
        b64(PKCS8_PEM.encode()): "pkcs8_private_key",
        b64(RSA_KEY[:-9]): None,
        random_bytes(300).hex(): None,
    }
    cases = [
        (f"{prefix}{key}{suffix}", [(key, kind)] if kind else [])
        for text, kind in keys.items()
        for key in (wrap_text(text, *layout) for layout in layouts)
        for prefix, suffix in [
            ("key: |\n    ", "\nnext: 1"),
            ("😀 my key\n", "\nRegards\nBob"),
        ]
    ]
    key = wrap_text(EC_KEY.hex(), 31, "\n  ")
    jwt = make_jwt("HS256", 32)
    word = "x" * 55
    cases += [
        (f"{key}\n  {key}", [(key, "ec_private_key")] * 2),
        (f"{word}\n  {jwt}", [(jwt, "signed_token")]),
        (f"{word}\n{PKCS8_PEM}", [(PKCS8_PEM, "pkcs8_private_key")]),
        ("word\n" * 20_000, []),
    ]
    texts = dict(enumerate(text for text, _ in cases))
    spans = find_secrets(make_documents_df(spark, texts)).filter("confirmed").collect()
    actual = [
        (span.doc_id, texts[span.doc_id][span.start : span.end], span.kind)
        for span in spans
    ]
    assert to_multiset(actual) == to_multiset(
        (n, *secret) for n, (_, secrets) in enumerate(cases) for secret in secrets
    )


@pytest.mark.parametrize(
    "start", [b"", b"\x30", b"\x30\x82", b"openssh-key-v1\0", b"[" * 5000]
)
@given(rest=st.binary(max_size=80))
def test_malformed_bytes_never_raise(start, rest):
    assert confirm(b64(start + rest)) is None


def test_empty_input_returns_no_spans(spark):
    assert find_secrets(make_documents_df(spark, {})).isEmpty()
