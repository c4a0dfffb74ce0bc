"""Passwords, tokens and keys in texts, also where they are encoded.

A text is searched as it stands and again under every encoding found in it:
escaped characters of URLs, JSON and HTML, base64, and compressed data within
base64. Each decoded layer goes to a worklist, is searched like the text itself
and may hold further layers, until nothing new turns up. Every layer knows from
which characters of the text each of its own came, so a secret found at any depth
is reported by its place in the text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

KINDS = ("assign", "access", "hex")
PATTERNS = (
    re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    re.compile(r"(AKIA[A-Z0-9]+)"),
    # Shorter runs are passed over at once.
    re.compile(r"([0-9a-f]{16,})"),
)
#: Characters that a kind's value needs.
LEAST = (12, 18, 16)

#: One escaped ASCII character. An escaped escape character, such as ``%2541``, is resolved at once, however deep.
ESCAPED = re.compile(
    r"%(?:25)*([0-7][0-9A-Fa-f])"
    r"|\\(?:u005[Cc])*(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))"
    r"|&(?:#38;|amp;)*#(?:[xX]([0-9A-Fa-f]{1,6})|([0-9]{1,7}));"
)
#: No secret fits into fewer characters of base64.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
BASE64_PART = re.compile(r"[A-Za-z0-9]{16,}")
NO_TEXT = re.compile(r"[\x00-\x08\x0E-\x1F\x7F]")
UNPACK = (
    (b"\x1f\x8b", lambda: zlib.decompressobj(31)),
    (b"\x78", lambda: zlib.decompressobj(15)),
    (b"BZh", bz2.BZ2Decompressor),
    (b"\xfd7zXZ\x00", lzma.LZMADecompressor),
)
#: Data that unpacks to more than this is taken for a decompression bomb and stays packed.
MAX_UNPACKED = 64 << 20

SECRETS = "array<struct<start:int,kind_no:int,end:int,depth:int,value:string>>"


def secrets_in_layer(text: str) -> Iterator[tuple[int, int, int]]:
    """``(start, kind_no, end)`` of the secrets that ``text`` shows as it stands."""
    for kind_no, (pattern, least) in enumerate(zip(PATTERNS, LEAST)):
        for match in pattern.finditer(text):
            if match.end(1) - match.start(1) >= least:
                yield match.start(), kind_no, match.end()


def unescaped(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """``text`` with escaped characters resolved, and from where to where each character stood; None without any."""
    pieces, begins, ends, upto = [], [], [], 0
    for match in ESCAPED.finditer(text):
        code = int(match[match.lastindex], 10 if match.lastindex == 5 else 16)
        usable = code < 0xD800 or 0xDFFF < code <= 0x10FFFF
        pieces += text[upto : match.start()], chr(code) if usable else "�"
        upto = match.end()
        begins.append(match.start())
        ends.append(upto)
    if not begins:
        return None
    inside = np.zeros(len(text) + 1, np.int32)
    inside[np.array(begins) + 1] += 1
    inside[ends] -= 1
    start = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
    end = start + 1
    end[np.searchsorted(start, begins)] = ends
    return "".join([*pieces, text[upto:]]), start, end


def unpacked(data: bytes) -> bytes | None:
    """The content of compressed ``data``; None if it isn't compressed, is damaged or is too large. Of a cut-off one the start."""
    for magic, opener in UNPACK:
        if data.startswith(magic):
            try:
                content = opener().decompress(data, MAX_UNPACKED + 1)
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                return None
            return content if len(content) <= MAX_UNPACKED else None
    return None


def decoded_text(token: str) -> tuple[str, np.ndarray | None] | None:
    """The text behind base64, and the byte at which each character starts; None if there is no text.

    Compressed content has no such bytes.
    """
    data = base64.urlsafe_b64decode(token[: len(token) - (len(token) % 4 == 1)].translate({43: 45, 47: 95}) + "==")
    packed, seen = False, set()
    while (content := unpacked(data)) is not None and content not in seen:
        seen.add(content)
        data, packed = content, True
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    if not text or NO_TEXT.search(text):
        return None
    if packed:
        return text, None
    return text, np.cumsum([0, *(len(c.encode()) for c in text[:-1])])


def layers_within(text: str) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Every text encoded in ``text``, with the start and end of each character's origin in ``text``."""
    if resolved := unescaped(text):
        yield resolved
    for match in BASE64.finditer(text):
        # Slashes and dashes are part of the alphabet, but also stand between parts of a path.
        found = [(match.start(), match.end(), decoded_text(match[0]))]
        if not found[0][2]:
            found = [(m.start(), m.end(), decoded_text(m[0])) for m in BASE64_PART.finditer(text, *match.span()) if m[0] != match[0]]
        for begin, end, decoded in found:
            if decoded:
                content, byte = decoded
                if byte is None:
                    yield content, np.broadcast_to(begin, len(content)), np.broadcast_to(end, len(content))
                else:
                    last = np.append(byte[1:], byte[-1] + len(content[-1].encode())) - 1
                    yield content, begin + byte // 3 * 4 + byte % 3, begin + last // 3 * 4 + last % 3 + 2


def secrets_in(text: str | None) -> list[tuple[int, int, int, int, str]]:
    """``(start, kind_no, end, depth, value)`` of all secrets, by start, then kind; depth 0 is the text itself.

    A secret that several layers show at the same place is reported once, from
    the outermost. A null text has none.
    """
    text = text or ""
    found = {span: (0, text[span[0] : span[2]]) for span in secrets_in_layer(text)}
    work = [(text, None, None, 0)]
    seen = set()
    while work:
        layer, start, end, depth = work.pop(0)
        for inner, begin, until in layers_within(layer):
            if start is not None:
                begin, until = start[begin], end[until - 1]
            key = (inner, int(begin[0]), int(until[-1]))
            if key in seen:
                continue
            seen.add(key)
            work.append((inner, begin, until, depth + 1))
            for a, kind_no, b in secrets_in_layer(inner):
                found.setdefault((int(begin[a]), kind_no, int(until[b - 1])), (depth + 1, inner[a:b]))
    return sorted((*span, *more) for span, more in found.items())


def secrets_of(text: Column) -> Column:
    """The secrets of a text column as ``array<struct<start, kind_no, end, depth, value>>``; see :func:`secrets_in`."""

    @F.pandas_udf(SECRETS)
    def scan(texts: pd.Series) -> pd.Series:
        names = ("start", "kind_no", "end", "depth", "value")
        return pd.Series([[dict(zip(names, secret)) for secret in secrets_in(text)] for text in texts], dtype=object)

    return scan(text)


def written(secrets: Column) -> Column:
    """``kind:start:end`` of every secret, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.element_at(names, s["kind_no"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, to remove them before training.

    Counts and ``base_sha256``, a digest of the places, cover what a text shows as
    it stands; ``spans`` also lists what its encoded parts hold. Returns
    ``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)``.
    """
    found = read_table(spark, data_dir, "documents").select("doc_id", secrets_of(F.col("text")).alias("secrets"))
    plain = F.filter("secrets", lambda s: s["depth"] == 0)
    counts = [
        F.size(F.filter("secrets", lambda s: (s["depth"] == 0) & (s["kind_no"] == i))).cast("long").alias(f"n_{k}")
        for i, k in enumerate(KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))
