"""Parsers that verify whether encoded text contains a private key or a signed token."""

import base64
import json
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import accumulate, groupby, product

_ARMOR_HEADER_PATTERN = r"[\w-]{1,40}+: [^\n]{0,200}+\n"
_ARMOR_PATTERN = (
    rf"-----BEGIN [A-Z0-9 ]++-----\s*+(?:{_ARMOR_HEADER_PATTERN})*+"
    r"[A-Za-z0-9+/=\s\\]++-----END [A-Z0-9 ]++-----"
)
# Framing to strip before decoding: armor delimiters, headers, checksum and line breaks.
_FRAMING_PATTERN = (
    rf"-----BEGIN [A-Z0-9 ]+-----\s*(?:{_ARMOR_HEADER_PATTERN})*|-----END [A-Z0-9 ]+-----"
    r"|\n=[\w+/]{4}|\\[rn]|[\s\\]"
)
_JWT_PATTERN = r"(?<![\w-])e[wy][\w-]{10,}+\.[\w-]*+\.[\w-]{20,}+"
_MIN_BLOB_CHARS = 60
_LINE_BREAK_PATTERN = r"[\x20\t]*+\r?\n[\x20\t]*+"
# Standard or URL-safe base64 (also matches hex), optionally indented and wrapped at any width.
_BLOB_PATTERN = (
    rf"(?<![\w+/-])(?=[\w+/-]{{{_MIN_BLOB_CHARS}}}|[\w+/-]++{_LINE_BREAK_PATTERN})"
    rf"(?=(?:[\w+/-](?:{_LINE_BREAK_PATTERN})?+){{{_MIN_BLOB_CHARS}}})"
    rf"[\w+/-]++(?:{_LINE_BREAK_PATTERN}(?!-----BEGIN |{_JWT_PATTERN})[\w+/-]++)*+(?:(?:{_LINE_BREAK_PATTERN})?+=){{0,2}}"
)
# Compatible with both the Python and Spark regex engines.
CANDIDATE_PATTERN = f"{_ARMOR_PATTERN}|{_JWT_PATTERN}|{_BLOB_PATTERN}"

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_DER_CONSTRUCTED_BIT = 0x20
# OID prefixes for password-based encryption in PKCS #5 and PKCS #12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# (packet tag, version) pairs that identify a secret-key packet.
_OPENPGP_SECRET_KEYS = {(5, b"\4"), (5, b"\5"), (5, b"\6")}
# Signature lengths in bytes for each token algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ["RS256", "RS384", "RS512", "PS256", "PS384", "PS512"], {128, 256, 384, 512}
    ),
}
_PARSE_ERRORS = (ValueError, RecursionError)


def confirm(candidate: str) -> list[tuple[str, int, int]] | None:
    """Return (format, start, end) for each secret in a ``CANDIDATE_PATTERN`` match, or None."""
    secrets, last_end = [], 0
    for start, end in _iter_candidate_spans(candidate):
        if start >= last_end:
            text = candidate[start:end]
            if secret_format := _detect_signed_token(text) or _detect_encoded_secret(
                text
            ):
                secrets.append((secret_format, start, end))
                last_end = end
    return secrets or None


def _iter_candidate_spans(candidate: str) -> Iterator[tuple[int, int]]:
    """Yield spans that may hold a single secret, ordered by start offset, then longest first.

    A match on a line-wrapped blob also captures words and other blobs on adjacent lines.
    """
    if "\n" not in candidate or candidate.startswith("-----BEGIN "):
        yield 0, len(candidate)
        return
    lines = list(re.finditer(r"[\w+/-]+", candidate))
    offsets = [0, *accumulate(len(line[0]) for line in lines)]
    padding_ends = [pad.end() for pad in re.finditer("=", candidate)]
    line_ranges = set(_iter_line_ranges([line[0] for line in lines], offsets))
    for start, stop in sorted(line_ranges, key=lambda bounds: (bounds[0], -bounds[1])):
        char_count = (
            offsets[stop] - offsets[start] if 0 <= start < stop <= len(lines) else 0
        )
        if char_count >= _MIN_BLOB_CHARS:
            padding = padding_ends[: -char_count % 4] if stop == len(lines) else []
            yield lines[start].start(), max([lines[stop - 1].end(), *padding])


def _iter_line_ranges(
    lines: list[str], offsets: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield candidate (start, stop) line ranges.

    These cover single lines, ranges matching the length declared in a DER header, and runs of
    similar lines with a one-line tolerance at each end.
    """
    index_by_offset = {offset: index for index, offset in enumerate(offsets)}
    joined = "".join(lines)
    for index, offset in enumerate(offsets[:-1]):
        yield index, index + 1
        for encoded_length in _iter_der_encoded_lengths(joined[offset : offset + 12]):
            if offset + encoded_length in index_by_offset:
                yield index, index_by_offset[offset + encoded_length]
    for key_func in (len, lambda line: len(line) >= _MIN_BLOB_CHARS, bool):
        stop = 0
        for _, run in groupby(lines, key_func):
            start, stop = stop, stop + len(list(run))
            yield from product(range(start - 1, start + 2), range(stop - 1, stop + 2))


def _iter_der_encoded_lengths(prefix: str) -> Iterator[int]:
    """Yield the hex and unpadded base64 lengths of the DER sequence starting with ``prefix``."""
    for data in _iter_decodings(prefix):
        if len(data) > 1 and data[0] == _SEQUENCE:
            length_bytes = max(data[1] - 0x80, 0)
            size = (
                2
                + length_bytes
                + (int.from_bytes(data[2 : 2 + length_bytes]) or data[1])
            )
            yield 2 * size + 2 * prefix.startswith("0x")
            yield (4 * size + 2) // 3


def _detect_signed_token(text: str) -> str | None:
    with suppress(*_PARSE_ERRORS):
        header, _, signature = text.split(".")
        match json.loads(_decode_base64(header)):
            case {"alg": str(algorithm)}:
                if len(_decode_base64(signature)) in _SIGNATURE_BYTES.get(
                    algorithm, ()
                ):
                    return "signed_token"
    return None


def _detect_encoded_secret(text: str) -> str | None:
    dek_info = re.search(r"\nDEK-Info: [\w-]+,((?:[0-9A-F]{16}){1,2})\s", text)
    for data in _iter_decodings(re.sub(_FRAMING_PATTERN, "", text)):
        # A PEM-encrypted key cannot be parsed, so check that it is a whole number of cipher blocks.
        if dek_info and len(data) >= 64 and len(data) % (len(dek_info[1]) // 2) == 0:
            return "encrypted_private_key"
        for detector in (
            _detect_der_key,
            _detect_openssh_key,
            _detect_openpgp_key,
            _detect_json_web_key,
            _detect_nested_secret,
        ):
            with suppress(*_PARSE_ERRORS):
                if secret_format := detector(data):
                    return secret_format
    return None


def _iter_decodings(text: str) -> Iterator[bytes]:
    for decode in (_decode_hex, _decode_base64):
        with suppress(ValueError):
            yield decode(text)


def _decode_hex(text: str) -> bytes:
    return bytes.fromhex(text.removeprefix("0x"))


def _decode_base64(text: str) -> bytes:
    unpadded = text.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(unpadded + "=" * (-len(unpadded) % 4), validate=True)


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes | list]]:
    """Recursively parse DER into (tag, content) pairs, which must consume ``data`` exactly."""
    fields, offset = [], 0
    while offset < len(data):
        tag, length = data[offset : offset + 2]
        offset += 2
        if length >= 0x80:
            length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + length_bytes])
            offset += length_bytes
        content = data[offset : offset + length]
        offset = offset + length
        if offset > len(data):
            raise ValueError("a length reaches past its parent")
        fields.append(
            (tag, _parse_der_fields(content) if tag & _DER_CONSTRUCTED_BIT else content)
        )
    return fields


def _detect_der_key(data: bytes) -> str | None:
    if data[:1] != bytes([_SEQUENCE]):
        return None
    [(_, fields)] = _parse_der_fields(data)
    tags, contents = zip(*fields)
    if tags == (_INTEGER,) * 9 and contents[0] == b"\0":
        return "rsa_private_key"
    if tags == (_INTEGER,) * 6 and contents[0] == b"\0":
        return "dsa_private_key"
    if (
        tags[:2] == (_INTEGER, _OCTETS)
        and contents[0] == b"\1"
        and 20 <= len(contents[1]) <= 72
    ):
        return "ec_private_key"
    if tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS) and _get_algorithm_oid(contents[1]):
        return "pkcs8_private_key" if _parse_der_fields(contents[2]) else None
    if tags == (_SEQUENCE, _OCTETS) and _get_algorithm_oid(contents[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_private_key"
    return None


def _get_algorithm_oid(fields: list[tuple[int, bytes | list]]) -> bytes:
    return fields[0][1] if fields and fields[0][0] == _OBJECT_ID else b""


def _detect_openssh_key(data: bytes) -> str | None:
    """Detect an OpenSSH private key.

    Expects the cipher name, KDF name, KDF options, a key count of 1, and then the public and
    private key sections.
    """
    if not data.startswith(_OPENSSH_MAGIC):
        return None

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    has_one_key = int.from_bytes(data[count_offset : count_offset + 4]) == 1
    is_complete = skip_strings(count_offset + 4, 2) == len(data)
    return "openssh_private_key" if has_one_key and is_complete else None


def _detect_openpgp_key(data: bytes) -> str | None:
    """Detect an OpenPGP private key (RFC 4880).

    Expects a secret-key packet followed by at least one more packet, consuming ``data`` exactly.
    """
    packets, offset = [], 0
    while offset < len(data):
        header, first_octet = data[offset : offset + 2]
        if header < 0x80:
            return None
        if header < 0xC0:
            tag = header >> 2 & 0x0F
            length_bytes = 1 << (header & 3)
            length = int.from_bytes(data[offset + 1 : offset + 1 + length_bytes])
        else:
            tag = header & 0x3F
            length_bytes = 1 if first_octet < 192 else 2 if first_octet < 224 else 5
            length_bias = {1: 0, 2: 0xC000 - 192, 5: 0xFF << 32}[length_bytes]
            length = max(
                int.from_bytes(data[offset + 1 : offset + 1 + length_bytes])
                - length_bias,
                0,
            )
        offset += 1 + length_bytes
        packets.append((tag, data[offset : offset + 1]))
        offset += length
    has_valid_start = len(packets) > 1 and packets[0] in _OPENPGP_SECRET_KEYS
    return "openpgp_private_key" if has_valid_start and offset == len(data) else None


def _detect_json_web_key(data: bytes) -> str | None:
    match json.loads(data):
        case {"kty": "RSA" | "EC" | "OKP", "d": str()} | {"kty": "oct", "k": str()}:
            return "private_web_key"
    return None


def _detect_nested_secret(data: bytes) -> str | None:
    """Detect a re-encoded secret. Recursion terminates because each decoding shortens the text."""
    candidates = re.findall(CANDIDATE_PATTERN, data.decode(), re.ASCII)
    return next(
        (secrets[0][0] for secrets in map(confirm, candidates) if secrets), None
    )
