"""Secret scan: keywords by one Aho-Corasick pass, anchored patterns at the hits, then checksums where a format has one."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import table

#: Kinds in the order in which spans of equal start are listed.
ASSIGN, ACCESS, HEX, CHECKED = "assign", "access", "hex", "checked"
KINDS = (ASSIGN, ACCESS, HEX, CHECKED)
#: Keywords in small letters and the kind of secret that may start there.
KEYWORDS = {
    "password": ASSIGN,
    "passwd": ASSIGN,
    "secret": ASSIGN,
    "token": ASSIGN,
    "apikey": ASSIGN,
    "api_key": ASSIGN,
    "akia": ACCESS,
    "ghp_": CHECKED,
    "gho_": CHECKED,
    "ghu_": CHECKED,
    "ghs_": CHECKED,
    "ghr_": CHECKED,
    "npm_": CHECKED,
}
PATTERNS = {
    ASSIGN: r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    ACCESS: r"AKIA[A-Z0-9]+",
    CHECKED: r"(?:gh[pousr]|npm)_([A-Za-z0-9]{36})(?![A-Za-z0-9])",
}
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
REDACTED = "[REDACTED]"

Span = tuple[int, int, str]


def checksum_holds(body: str) -> bool:
    """Whether the last six characters are the CRC-32 of the others in base 62."""
    value = 0
    for c in body[-6:]:
        value = value * 62 + BASE62.index(c)
    return value == zlib.crc32(body[:-6].encode())


def _scanner():
    """A function from a text to its secrets as (start, end, kind), by start and then kind."""
    keys = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        keys.add_word(word, (len(word), kind))
    keys.make_automaton()
    patterns = {kind: re.compile(p, re.ASCII) for kind, p in PATTERNS.items()}
    long_hex = re.compile(f"[0-9a-f]{{{LEAST_HEX},}}")
    small = {c: c + 32 for c in range(65, 91)}

    def scan(text: str) -> list[Span]:
        low = text.lower()
        if len(low) != len(text):  # a letter became two; positions must stay
            low = text.translate(small)
        spans = [(m.start(), m.end(), HEX) for m in long_hex.finditer(text)]
        free = dict.fromkeys(PATTERNS, 0)
        for start, kind in sorted((end + 1 - size, kind) for end, (size, kind) in keys.iter(low)):
            if start < free[kind] or not (m := patterns[kind].match(text, start)):
                continue
            if kind != CHECKED:  # a match that is too short still uses up its text
                free[kind] = m.end()
            if (
                (kind == ASSIGN and len(m[1]) >= LEAST_VALUE)
                or (kind == ACCESS and len(m[0]) >= LEAST_ACCESS)
                or (kind == CHECKED and checksum_holds(m[1]))
            ):
                spans.append((start, m.end(), kind))
        return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))

    return scan


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``secrets``, an array of (kind, start, end) in code points, for every row of ``docs`` (doc_id, text).

    Kinds: ``assign``, a value given to a password, secret, token or key; ``access``, an access key ID; ``hex``, a long
    run of hexadecimal digits; ``checked``, a token whose embedded checksum holds. Spans of different kinds may overlap.
    Null and empty texts have none. Repeated rows are scanned each.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner()
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in scan(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])

    ids = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    return ids.mapInArrow(find, "doc_id long, secrets array<struct<kind string, start int, end int>>")


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; overlapping secrets become one mark. ``n_chars`` is kept right."""
    at = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = _scanner()
        for batch in batches:
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                parts, done = [], 0
                for start, end, _ in scan(text or ""):
                    if start >= done:
                        parts += [text[done:start], REDACTED]
                    done = max(done, end)
                texts.append("".join([*parts, text[done:]]) if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = docs.mapInArrow(clean, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, all spans as text, and a digest of the pattern-only spans."""
    base = "filter(secrets, s -> s.kind <> 'checked')"
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    count = "cast(size(filter(secrets, s -> s.kind = '{0}')) as long) n_{0}"
    return secret_spans(table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *[count.format(kind) for kind in KINDS],
        f"sha2({listed.format(base)}, 256) base_sha256",
        f"{listed.format('secrets')} spans",
    )
