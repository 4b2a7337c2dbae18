"""Secrets in texts: known forms by pattern, and encoded keys and tokens by their structure.

Base64 and hex runs are reported only when what they decode to has the
structure of a secret: an ASN.1 private key or an OpenSSH key whose nested
lengths fill their parents exactly, or a signed token whose header names an
algorithm. The declared lengths also say where an encoded key ends.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collectra.llm.arrow import bound_batches

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

# Kinds in the order in which spans with one start are listed.
PATTERN_KINDS = ("assign", "access", "hex")
STRUCTURE_KINDS = ("private_key", "openssh_key", "signed_token")
KINDS = PATTERN_KINDS + STRUCTURE_KINDS

SSH_MAGIC = b"openssh-key-v1\0"
# Runs whose first bytes can begin an ASN.1 sequence (0x30) or an OpenSSH key, in base64 and in hex. In base64 they may
# follow the dashes of a PEM header or an escaped line end directly.
BASE64_KEY = re.compile(
    r"(?:(?<![A-Za-z0-9+/_-])|(?<=-----)|(?<=\\[nrt]))(?:M[A-I]|b3BlbnNzaC1rZXktdjEA)[A-Za-z0-9+/_-]{6}")
# A line of base64 and what may part it from the next: line ends, also escaped ones, indentation and spaces.
BASE64_LINE = re.compile(r"([A-Za-z0-9+/_-]+)(?:\s|\\+[nrt\r\n])*")
# Base64 of "-----BEGIN ", and long lines that continue it; the last line may be short.
ENCODED_PEM = re.compile(r"(?<![A-Za-z0-9+/_-])LS0tLS1CRUdJTi[A-Za-z0-9+/_-]+"
                         r"(?:(?:\s|\\+[nrt])+[A-Za-z0-9+/_-]{40,})*(?:(?:\s|\\+[nrt])+[A-Za-z0-9+/_-]+)?")
PEM_FOOTER = re.compile(r"\s*-----END [A-Z0-9 ]+-----(?:\r?\n)?")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])(?:30|6[Ff]70656[Ee])[0-9A-Fa-f]{40,}")
TOKEN_HEADER = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+(?=\.)")
# What follows the header of a signed and of an encrypted token.
SIGNED_REST, ENCRYPTED_REST = (re.compile(rf"(?:\.[A-Za-z0-9_-]*){{{n}}}") for n in (2, 4))

INTEGER, BIT_STRING, OCTET_STRING, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, first content byte and end of the ASN.1 element at ``at``; None if its header is not valid."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        width = length & 0x7F
        if not width or start + width > len(data):
            return None
        length, start = int.from_bytes(data[start:start + width], "big"), start + width
    return tag, start, start + length


def children(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill ``start`` to ``end`` exactly, else None."""
    found = []
    while start < end:
        child = element(data, start)
        if child is None or child[2] > end:
            return None
        found.append(child)
        start = child[2]
    return found


def is_private_key(data: bytes) -> bool:
    """Whether one ASN.1 sequence holds an RSA, DSA, EC or wrapped private key, encrypted ones included."""
    outer = element(data, 0)
    parts = children(data, outer[1], outer[2]) if outer and outer[2] == len(data) else None
    if not parts or outer[0] != SEQUENCE:
        return False
    tags = [tag for tag, _, _ in parts]
    versioned = tags[0] == INTEGER and parts[0][2] - parts[0][1] == 1 and data[parts[0][1]] <= 1
    if versioned and len(tags) in (6, 9, 10) and tags[1:6] == [INTEGER] * 5:
        return True
    if versioned and tags[1:2] == [OCTET_STRING]:
        return parts[1][2] - parts[1][1] >= 16 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    at = 1 if versioned else 0
    if tags[at:at + 2] != [SEQUENCE, OCTET_STRING]:
        return False
    algorithm = children(data, *parts[at][1:])
    return bool(algorithm) and algorithm[0][0] == OBJECT_ID


def ssh_key_end(data: bytes) -> int | None:
    """Where an OpenSSH private key ends by its nested lengths; None if they do not fit ``data``."""
    at = len(SSH_MAGIC)

    def skip(position: int) -> int:
        length = int.from_bytes(data[position:position + 4], "big")
        return position + 4 + length if position + 4 <= len(data) else len(data) + 1

    for _ in range(3):  # cipher, key derivation and its options
        at = skip(at)
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    left = keys + 1  # public keys, then the private part
    while left and at <= len(data):
        at, left = skip(at), left - 1
    return at if keys and at <= len(data) else None


def key_in(data: bytes) -> tuple[str, int] | None:
    """Kind and length in bytes of the private key that ``data`` begins with."""
    if data.startswith(SSH_MAGIC):
        end = ssh_key_end(data)
        return ("openssh_key", end) if end else None
    outer = element(data, 0)
    if outer and outer[0] == SEQUENCE and outer[2] <= len(data) and is_private_key(data[:outer[2]]):
        return "private_key", outer[2]
    return None


def _base64_bytes(text: str) -> bytes:
    text = text[:len(text) // 4 * 4] if len(text) % 4 == 1 else text + "=" * (-len(text) % 4)
    return base64.b64decode(text.replace("-", "+").replace("_", "/"))


def _base64_places(text: str, start: int, needed: int | None) -> list[int]:
    """Where the first ``needed`` base64 characters from ``start`` on stand, over any number of lines; None takes all."""
    places: list[int] = []
    while (needed is None or len(places) < needed) and (line := BASE64_LINE.match(text, start)):
        places.extend(range(*line.span(1)))
        start = line.end()
    return places[:needed]


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    done = 0
    for found in BASE64_KEY.finditer(text):
        start = found.start()
        if start < done:
            continue
        # Enough for an ASN.1 header and the tag of its first part.
        head = _base64_bytes("".join(text[k] for k in _base64_places(text, start, 12)))
        outer = element(head, 0)
        if head[0] == SEQUENCE and (outer is None or head[outer[1]:outer[1] + 1] not in (b"\x02", b"\x30")):
            continue
        # The header says how many characters to decode.
        needed = -(-outer[2] * 4 // 3) if head[0] == SEQUENCE else None
        if needed and needed > len(text) - start:
            continue
        places = _base64_places(text, start, needed)
        if needed and len(places) < needed:
            continue
        key = key_in(_base64_bytes("".join(text[k] for k in places)))
        if key:
            kind, size = key
            done = places[-(-size * 4 // 3) - 1] + 1
            while done < len(text) and text[done] == "=":
                done += 1
            yield kind, start, done
    for found in HEX_KEY.finditer(text):
        digits = found[0]
        key = key_in(bytes.fromhex(digits[:len(digits) // 2 * 2]))
        if key:
            yield key[0], found.start(), found.start() + 2 * key[1]


def keys_encoded_twice(text: str) -> Iterator[tuple[str, int, int]]:
    """PEM files that were encoded as a whole, as cluster secrets and build variables hold them."""
    for found in ENCODED_PEM.finditer(text):
        places = _base64_places(found[0], 0, None)
        inner = _base64_bytes("".join(found[0][k] for k in places)).decode("latin-1")
        for kind, _, end in encoded_keys(inner):
            footer = PEM_FOOTER.match(inner, end)
            size = footer.end() if footer else end
            last = found.start() + places[-(-size * 4 // 3) - 1] + 1
            while last < len(text) and text[last] == "=":
                last += 1
            yield kind, found.start(), last
            break


def signed_tokens(text: str) -> Iterator[tuple[str, int, int]]:
    """Tokens whose header names an algorithm; it also says how many segments follow, so a full stop after them stays out."""
    done = 0
    for found in TOKEN_HEADER.finditer(text):
        if found.start() < done:
            continue
        try:
            header = json.loads(_base64_bytes(found[0]))
        except (ValueError, binascii.Error, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            rest = (ENCRYPTED_REST if "enc" in header else SIGNED_REST).match(text, found.end())
            if rest:
                done = rest.end()
                yield "signed_token", found.start(), done


def secrets_in(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind; null has none."""
    if not text:
        return []
    spans = [("assign", found.start(), found.end()) for found in ASSIGNMENT.finditer(text)
             if len(found[2]) >= SHORTEST_VALUE]
    spans += [("access", found.start(), found.end()) for found in ACCESS_KEY.finditer(text)]
    spans += [("hex", found.start(), found.end()) for found in HEX_RUN.finditer(text)]
    spans += [*encoded_keys(text), *keys_encoded_twice(text), *signed_tokens(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``secrets``, an array of (kind, start, end).

    Offsets count code points, the end exclusive. Null and empty texts have
    no secrets; repeated rows give repeated results.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def secrets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span)) for span in secrets_in(text)] for text in texts],
                            dtype=object)

    return docs.select(F.col(id_col), secrets(F.col(text_col)).alias("secrets"))
