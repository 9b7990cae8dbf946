"""Finding credentials in texts.

One pass of an Aho-Corasick automaton finds the keywords by which most credentials can be told.
Regular expressions are then tried at those places only, anchored there. Tokens that carry a
checksum or a structure of their own count only if that is right.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import zlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.llm.tokens import chunks
from strata.session import ship_package
from strata.tables import load_table

#: Kinds of finds, in the order in which finds at one place are listed. The first three are the base kinds.
KINDS = ("assign", "access", "hex", "github", "npm", "jwt", "private_key")
BASE_KINDS = KINDS[:3]

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
HEX_RUN = re.compile(r"[0-9a-f]{24,}")

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def _ends_in_crc(token: str) -> bool:
    """The last six characters are the CRC-32 of those before them (after the prefix) in base 62."""
    body, end = token.split("_", 1)[1][:-6], token[-6:]
    left, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        left, digit = divmod(left, 62)
        digits = _BASE62[digit] + digits
    return digits == end


def _has_json_header(token: str) -> bool:
    head = token.split(".", 1)[0]
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, TypeError):
        return False


def _holds_key(block: str) -> bool:
    """The block is base64 and, where it is a plain ASN.1 sequence, as long as that says."""
    inner = re.sub(r"\s|-----[^-]+-----", "", block)
    try:
        raw = base64.b64decode(inner, validate=True)
    except (binascii.Error, ValueError):
        return False
    if len(raw) < 4 or raw[0] != 0x30:
        return len(raw) >= 32
    n = raw[1] & 0x7F if raw[1] & 0x80 else 0
    return len(raw) == 2 + n + (int.from_bytes(raw[2 : 2 + n], "big") if n else raw[1])


_TOKEN_RUN = re.compile(r"[A-Za-z0-9_-]+")

#: Keyword in lower case: kind, expression to try where the keyword starts, and check of what it matches.
SIGNS = {
    **{k: ("assign", ASSIGNED, None) for k in ("password", "passwd", "secret", "token", "apikey", "api_key")},
    "akia": ("access", re.compile(r"AKIA[A-Z0-9]{16,}"), None),
    **{k: ("github", re.compile(r"gh[opsur]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), _ends_in_crc) for k in ("gho_", "ghp_", "ghs_", "ghu_", "ghr_")},
    "npm_": ("npm", re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), _ends_in_crc),
    "eyj": ("jwt", re.compile(r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), _has_json_header),
    "-----begin ": ("private_key", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), _holds_key),
}


@cache
def _keywords():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in SIGNS:
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every find, in code points, ordered by start and then by kind.

    Finds of one kind don't overlap; the leftmost counts. What an assignment's match covers is
    passed over even where its value is too short (under 6 characters) to be a find.
    """
    if not text:
        return []
    found = [("hex", m.start(), m.end()) for m in HEX_RUN.finditer(text)]
    # Bytes lower-case A-Z alone, which keeps every character in its place.
    plain = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    free = dict.fromkeys(KINDS, 0)
    for start, word in sorted((last - len(word) + 1, word) for last, word in _keywords().iter(plain)):
        kind, expression, right = SIGNS[word]
        if start < free[kind]:
            continue
        if not (m := expression.match(text, start)):
            if kind == "jwt" and text.startswith("eyJ", start):
                # Nothing that starts later in this run of letters matches either.
                free[kind] = _TOKEN_RUN.match(text, start).end()
        else:
            free[kind] = m.end()
            if (kind != "assign" or len(m[2]) >= 6) and (right is None or right(m[0])):
                found.append((kind, m.start(), m.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redact(text: str | None, mark: str = "[removed]") -> str | None:
    """The text with each find, or group of overlapping finds, replaced by a mark."""
    if not text or not (found := find_secrets(text)):
        return text
    parts, at = [], 0
    for _, start, end in found:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted(text: Column) -> Column:
    """Column of texts without their credentials. NULL stays NULL and clean texts stay as they are."""
    ship_package()

    @F.arrow_udf(StringType())
    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    return clean(text)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """A row for each document: doc_id and `found`, an array of kind, start and end (code points).

    NULL and empty texts have no finds. Repeated rows and NULL ids each give their own row.
    """
    ship_package(documents.sparkSession)
    find = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in chunks(batches, limit=8 << 20):
            found = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(t.as_py())] for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found, pa.list_(find))], ["doc_id", "found"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, found array<struct<kind string, start bigint, end bigint>>")


def _listed(finds: Column) -> Column:
    return F.concat_ws(",", F.transform(finds, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))


def run_scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of finds of each base kind in every document, a digest of them, and all finds listed."""
    of = lambda *kinds: F.filter("found", lambda x: x["kind"].isin(*kinds))
    return scan_secrets(load_table(spark, tables_dir, "documents")).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(of(*BASE_KINDS)), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"),
    )
