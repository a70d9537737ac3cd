"""Find credentials in documents, and link the parts of multipart credentials.

Some findings stand on their own: a value assigned to a telling name, an access
key, a long hexadecimal string. A long random-looking string alone is a weak
candidate. It is reported only where an account or access identifier is within
the same scope; an endpoint there is reported with them. Parts of one document
are joined as intervals: each candidate meets the identifiers and endpoints
whose distance to it is within ``reach`` characters and that no blank line
separates.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.storage import read_corpus_table

BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("identifier", "weak_key", "endpoint")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII)
WEAK_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")
WEAK_KEY_PARTS = [re.compile(part) for part in ("[0-9]", "[A-Z]", "[a-z]")]
ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|\b(?:host|endpoint|server)\x20*[:=]\x20*[\w.-]+(?::\d+)?", re.ASCII)

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Findings that need no context, by start and then kind; offsets count code points."""
    found = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], BASE_KINDS.index(s[0])))


def linked_spans(text: str, base: list[Span], reach: int) -> list[Span]:
    """Weak keys with an identifier in their scope, that identifier, and the endpoint if there is one."""
    assigns = "=" in text or ":" in text
    identifiers = [m.span() for m in IDENTIFIER.finditer(text)] if assigns else []
    identifiers = sorted(identifiers + [s[1:] for s in base if s[0] == "access"])
    if not identifiers:
        return []
    endpoints = [m.span() for m in ENDPOINT.finditer(text)] if assigns else []
    taken = [s[1:] for s in base] + endpoints
    starts = sorted(taken)
    found: set[Span] = set()
    breaks = [m.start() for m in re.finditer(r"\n[\x20\t]*\n", text)]

    def nearest(parts, a, b):
        """The closest part beside ``[a, b)``, within its reach and paragraph."""
        at = bisect_left(parts, (a, b))
        near = [p for p in parts[max(0, at - 2) : at + 2] if 0 <= max(p[0] - b, a - p[1]) <= reach]
        near = [p for p in near if bisect_right(breaks, min(a, p[0])) == bisect_left(breaks, max(a, p[0]))]
        return min(near, key=lambda p: max(p[0] - b, a - p[1]), default=None)

    for m in WEAK_KEY.finditer(text):
        a, b = m.span()
        if not all(part.search(text, a, b) for part in WEAK_KEY_PARTS):
            continue
        at = bisect_left(starts, (b, b))
        if any(x < b and a < y for x, y in starts[max(0, at - 4) : at]):
            continue
        identifier, endpoint = nearest(identifiers, a, b), nearest(endpoints, a, b)
        if identifier:
            found |= {("identifier", *identifier), ("weak_key", a, b)} | ({("endpoint", *endpoint)} if endpoint else set())
    return list(found)


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = 300) -> DataFrame:
    """``(doc_id, spans)``: one row per input row; a NULL text counts as empty.

    ``spans`` holds ``(kind, start, end)`` by start, then kind, ends exclusive,
    in code points of the whole text.
    """
    order = {kind: i for i, kind in enumerate(BASE_KINDS + LINKED_KINDS)}
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            rows = []
            for value in batch.column(1):
                own = value.as_py() or ""
                base = base_spans(own)
                spans = sorted(base + linked_spans(own, base, reach), key=lambda s: (s[1], order[s[0]], s[2]))
                rows.append([dict(zip(("kind", "start", "end"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, schema)


def redact_secrets(docs: DataFrame, text: str = "text", reach: int = 300, mark: str = "[secret]") -> DataFrame:
    """The documents with every finding but endpoints replaced by ``mark``; other columns stay."""

    def clean(own: str | None) -> str | None:
        if not own:
            return own
        base = base_spans(own)
        parts, at = [], 0
        for kind, a, b in sorted(base + linked_spans(own, base, reach), key=lambda s: s[1:]):
            if kind != "endpoint" and b > at:
                parts += [own[at:a], mark] if a >= at else []
                at = b
        return "".join(parts) + own[at:]

    place = docs.columns.index(text)

    def run(batches):
        for batch in batches:
            cleaned = pa.array([clean(v.as_py()) for v in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), cleaned)

    return docs.mapInArrow(run, docs.schema)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the findings that stand alone, and all spans."""
    found = find_secrets(read_corpus_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind) for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )
