"""Secrets in texts: patterns first, then proof by structure.

Patterns find assigned passwords and tokens, access keys and long hex
strings. Anything else that could be an encoded key is decoded, and is
reported only if its structure holds: the nested lengths of a key encoding
must fill it exactly, and the header of a signed token must read as one.
Long random-looking strings that are no keys are thereby left alone.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame

from litigia.llm.batches import map_texts

#: Kinds found by pattern, and those confirmed by structure, in the order in which spans with the same start are listed.
PATTERN_KINDS, CONFIRMED_KINDS = ("assign", "access", "hex"), ("signed_token", "private_key")

ASSIGNED = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGNED_NAMES = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
SIGNED_TOKEN = re.compile(r"ey(?<![A-Za-z0-9_-]ey)([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
KEY_BLOCK = re.compile(r"-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END (?:[A-Z]{2,9} )?PRIVATE KEY-----")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{64,}={0,2}")

# tags of the distinguished encoding rules
INTEGER, OCTETS, NAME, SEQUENCE, CONTEXTS = 0x02, 0x04, 0x06, 0x30, {0xA0, 0xA1}
#: Object identifiers of password-based encryption begin with these bytes.
ENCRYPTION = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
OPENSSH = b"openssh-key-v1\0"


def tagged_values(data: bytes, most: int = 16) -> list[tuple[int, bytes]]:
    """The (tag, content) values that fill some encoded data exactly; none if a length does not fit or there are too many."""
    values, at = [], 0
    while at < len(data):
        if len(values) == most or at + 2 > len(data):
            return []
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            digits = size & 0x7F
            size = int.from_bytes(data[at : at + digits], "big") if 0 < digits <= 4 else len(data)
            at += digits
        if at + size > len(data):
            return []
        values.append((tag, data[at : at + size]))
        at += size
    return values


def _is_encoded_key(data: bytes) -> bool:
    """Whether the data is one sequence with the parts of an RSA, DSA, elliptic-curve, wrapped or encrypted private key."""
    if len(data) < 32 or data[0] != SEQUENCE:
        return False
    outer = tagged_values(data, 1)
    parts = tagged_values(outer[0][1]) if outer else []
    tags, first = [tag for tag, _ in parts], parts[0][1] if parts else b""
    if tags in ([INTEGER] * 9, [INTEGER] * 6):
        return first == b"\0"
    if tags[:2] == [INTEGER, OCTETS]:
        return first == b"\1" and set(tags[2:]) <= CONTEXTS
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        return first in (b"\0", b"\1") and [tag for tag, _ in tagged_values(parts[1][1])][:1] == [NAME]
    algorithm = tagged_values(first) if tags == [SEQUENCE, OCTETS] else []
    return bool(algorithm) and algorithm[0][0] == NAME and algorithm[0][1].startswith(ENCRYPTION)


def _is_openssh_key(data: bytes) -> bool:
    """Whether counted strings fill the data as in an OpenSSH key file: three settings, the public keys, the private part."""
    if not data.startswith(OPENSSH):
        return False
    at, left, counted = len(OPENSSH), 3, False
    while left and at + 4 <= len(data):
        size = int.from_bytes(data[at : at + 4], "big")
        at, left = at + 4 + size, left - 1
        if not left and not counted:
            left, counted = int.from_bytes(data[at : at + 4], "big") + 1, True
            at += 4
    return counted and not left and at == len(data)


def decoded(run: str) -> list[bytes]:
    """What a run of letters and digits may stand for: hex digits, or base64 in either alphabet with or without padding."""
    run, found = run.rstrip("="), []
    if len(run) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", run):
        found.append(bytes.fromhex(run))
    try:
        found.append(base64.b64decode(run.replace("-", "+").replace("_", "/") + "=" * (-len(run) % 4), validate=True))
    except binascii.Error:
        pass
    return found


def is_private_key(data: bytes) -> bool:
    """Whether decoded data is a private key, in binary or once more as a text block."""
    if data.startswith(b"-----BEGIN "):
        return any(map(_block_holds_key, KEY_BLOCK.finditer(data.decode("latin-1"))))
    return _is_encoded_key(data) or _is_openssh_key(data)


def _block_holds_key(block: re.Match) -> bool:
    return any(_is_encoded_key(data) or _is_openssh_key(data) for data in decoded("".join(block.group(1).split())))


def _is_signed_token(match: re.Match) -> bool:
    """Whether the first two parts decode to objects, the header naming a signature method."""
    try:
        header, claims = (json.loads(decoded(part)[-1]) for part in ("ey" + match.group(1), match.group(2)))
    except (ValueError, IndexError, RecursionError):
        return False
    return isinstance(claims, dict) and isinstance(header, dict) and header.get("alg") not in (None, "", "none")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start, then kind; positions count characters.

    Matches of one kind never overlap; a span may be found as several kinds.
    """
    found = []
    lowered = text.lower()
    if any(name in lowered for name in ASSIGNED_NAMES):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m.group(1)) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    # no run of letters and digits is longer than the word it stands in
    longest = max(map(len, text.split()), default=0)
    if longest >= 32:
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
        found += [("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text) if _is_signed_token(m)]
    if "PRIVATE KEY-----" in text:
        found += [("private_key", *m.span()) for m in KEY_BLOCK.finditer(text) if _block_holds_key(m)]
    if longest >= 64:
        blocks = [(start, end) for kind, start, end in found if kind == "private_key"]
        for m in ENCODED.finditer(text):
            if any(map(is_private_key, decoded(m.group()))) and not any(s <= m.start() < e for s, e in blocks):
                found.append(("private_key", *m.span()))
    kinds = PATTERN_KINDS + CONFIRMED_KINDS
    return sorted(found, key=lambda span: (span[1], kinds.index(span[0]), span[2]))


def scan(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns and `secrets`, an array of (kind, start, stop), for every whole text.

    Null and empty texts hold none; repeated rows are each scanned; an empty
    table gives no rows.
    """

    def start():
        return lambda texts: [[[dict(zip(("kind", "start", "stop"), span)) for span in find_secrets(text)] for text in texts]]

    return map_texts(docs, keep, "secrets array<struct<kind:string,start:bigint,stop:bigint>>", start)
