"""Search for secrets with a trigram index over each batch of documents.

From every rule's regular expression follows a Boolean query over trigrams. A task
indexes the trigrams that these queries name, batch by batch: each has the list of the
batch's documents that hold it. Intersecting the lists gives a rule's candidates, and only
those are searched with the expression itself. Rules that no trigram must accompany are
tried on every document. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallystream.llm.trigram_query import trigram_query
from tallystream.llm.words import id_and_text, rows

# Text bytes indexed at a time.
_SEGMENT_BYTES = 4_000_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of a group."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12,
        group=2,
        any_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=18),
    Rule("hex", r"[0-9a-f]+", least=16),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment", r"(?:sk|rk)_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


class Scanner:
    """Finds the spans of all rules in lists of texts."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.searches = [
            re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)) for r in rules
        ]
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.trigrams = sorted({t for q in self.queries for clause in q for t in clause})
        self.number = np.zeros(1 << 24, dtype=np.uint16)
        for i, t in enumerate(self.trigrams, 1):
            self.number[int.from_bytes(t, "big")] = i

    def candidates(self, texts: Sequence[bytes]) -> list[set[int]]:
        """Per rule the places of the texts that fulfil its query, from posting lists."""
        postings: dict[bytes, set[int]] = {t: set() for t in self.trigrams}
        for i, text in enumerate(texts):
            data = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
            if len(data) > 2:
                found = self.number[(data[:-2] << 16) | (data[1:-1] << 8) | data[2:]]
                for t in np.unique(found[found > 0]).tolist():
                    postings[self.trigrams[t - 1]].add(i)
        every = set(range(len(texts)))
        return [
            every.intersection(*(set().union(*(postings[t] for t in clause)) for clause in query))
            for query in self.queries
        ]

    def __call__(self, texts: Sequence[bytes]) -> list[list[tuple[int, int, int]]]:
        """(start, rule, end) of each secret, in order, for each text."""
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        candidates = self.candidates(texts)
        for i in sorted(set().union(*candidates)):
            text = texts[i].decode("utf-8", "replace")
            for order, rule in enumerate(self.rules):
                if i in candidates[order]:
                    spans[i] += [
                        (m.start(), order, m.end())
                        for m in self.searches[order].finditer(text)
                        if m.end(rule.group) - m.start(rule.group) >= rule.least
                    ]
            spans[i].sort()
        return spans


def _segments(texts: Sequence[bytes]) -> Iterator[Sequence[bytes]]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > _SEGMENT_BYTES:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    yield texts[start:]


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id, secrets`` per input row: where secrets stand in the whole text.

    ``secrets`` is an array of ``kind, start, end`` (code points, end exclusive), ordered
    by start and then as the rules are. Matches of one rule don't overlap and are taken
    from the left; one whose length falls short is dropped. Spans of different rules may
    overlap. Null and empty texts have none. Other columns of ``docs`` are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = [text or b"" for _, text in rows(iter([batch]))]
            spans = [
                [{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in own]
                for segment in _segments(texts)
                for own in scanner(segment)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, pa.list_(_SPAN))], ["doc_id", "secrets"]
            )

    return id_and_text(docs).mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "***") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping ones by one.

    All rows and columns stay. Null texts stay null.
    """

    def replace(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        if not spans:
            return text
        out, done = [], 0
        for start, _, end in spans:
            if start >= done:
                out += [text[done:start], mask]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            spans = [
                own
                for segment in _segments([(text or "").encode() for text in texts])
                for own in scanner(segment)
            ]
            new = pa.array(map(replace, texts, spans), batch.schema.field(at).type)
            columns = [new if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(rewrite, docs.schema)
