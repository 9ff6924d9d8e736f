"""Secret scans: fixed patterns, and a test of how well a tokenizer packs a string.

A tokenizer's vocabulary holds the pieces of natural text and code, so words
take few tokens and random strings take many. Strings of letters and digits
with few characters per token are taken for secrets, except known forms of
digests and identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from sitelens.llm.batches import small
from sitelens.llm.tokens import encoding, read_ranks

KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                         re.IGNORECASE | re.ASCII),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
# A dot ends a candidate, so each part of a dotted key is tested by itself.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# Digests (in hex of usual lengths, or in base64 after their name, as lock files have them) and identifiers
# (UUIDs, all-digit numbers).
KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64}"
                   r"|sha1[-=][\w+/-]{27}=?|sha256[-=][\w+/-]{43}=?|sha384[-=][\w+/-]{64}|sha512[-=][\w+/-]{86}(?:==)?"
                   r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)")
Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, leftmost and without overlap within a kind."""
    found = [(m.start(), m.end(), "assign") for m in PATTERNS["assign"].finditer(text) if len(m[2]) >= 8]
    return found + [(m.start(), m.end(), kind) for kind in ("access", "hex") for m in PATTERNS[kind].finditer(text)]


def random_spans(text: str, tokens, least_per_token: float) -> list[Span]:
    """Strings with fewer than ``least_per_token`` characters per token."""
    return [(m.start(), m.end(), "random") for m in CANDIDATE.finditer(text)
            if not KNOWN.fullmatch(m[0]) and len(m[0]) < least_per_token * len(tokens.encode_ordinary(m[0]))]


def all_spans(text: str, tokens, least_per_token: float) -> list[Span]:
    """Spans of every kind, by start and then kind."""
    spans = pattern_spans(text) + random_spans(text, tokens, least_per_token)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(docs: DataFrame, vocabulary: str, least_per_token: float = 2.0) -> DataFrame:
    """Replace ``text`` by ``secrets``: an array of (start, end, kind), by start and then kind.

    Positions count code points and ends are exclusive. A null or empty text
    has none. ``vocabulary`` is a tiktoken file, which only the driver reads.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    names = [n for n in docs.columns if n != "text"]
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in small(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in all_spans(text or "", tokens, least_per_token)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(found, spans_type)],
                                             [*names, "secrets"])

    schema = ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names)
    return docs.select(*[f"`{n}`" for n in names], "text").mapInArrow(
        run, ", ".join(filter(None, [schema, "secrets array<struct<start: int, end: int, kind: string>>"])))


def mask_secrets(text: str, spans: list[tuple[int, int]], mark: str = "[secret]") -> str:
    """``text`` with each stretch covered by spans replaced by ``mark``."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_secrets(docs: DataFrame, vocabulary: str, least_per_token: float = 2.0) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and all other columns as they are. A null text stays null."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoding(ranks.value)
        for batch in small(batches):
            texts = [text and mask_secrets(text, [s[:2] for s in all_spans(text, tokens, least_per_token)])
                     for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, "text", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, docs.schema)
