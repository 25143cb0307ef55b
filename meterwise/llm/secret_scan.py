"""Find secrets in texts, with a trigram index that spares most texts most patterns.

From each pattern follows which trigrams a matching text must hold, as a Boolean query. Each
task builds an inverted index of its texts, restricted to the trigrams that some query asks for,
intersects the postings, and runs a pattern over the texts that remain. A pattern that demands
no trigram runs over all texts. The index never leaves its task, so nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.llm.words import slices, utf8

#: Alternatives that a stretch of a pattern may have before it is cut in two.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if ``group`` of the pattern has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        # ASCII: otherwise "s" and "k" in any case would match two letters outside it as well.
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Assignments of secrets, access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Credentials with a form of their own.
MORE_RULES = (
    Rule("repository", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abeoprs]-[A-Za-z0-9-]{20,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
)

#: One alternative is the set of trigrams of a string; a clause needs one of its alternatives, a query all its clauses.
Query = list[frozenset[frozenset[bytes]]]


def _clause(strings: set[str]) -> Query:
    found = set()
    for text in strings:
        code = text.encode().lower()
        found.add(frozenset(code[i : i + 3] for i in range(len(code) - 2)))
    return [] if frozenset() in found else [frozenset(found)]


def _strings(kind, value) -> set[str] | None:
    """All strings that a part of a pattern matches, if they are few and plain."""
    if kind is kinds.LITERAL:
        return {chr(value)}
    if kind is kinds.IN:
        chars = set()
        for what, x in value:
            if what is kinds.LITERAL:
                chars.add(chr(x))
            elif what is kinds.RANGE and x[1] - x[0] < 8:
                chars.update(map(chr, range(x[0], x[1] + 1)))
            else:
                return None
        return chars if len(chars) <= 8 else None
    if kind is kinds.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is kinds.BRANCH:
        parts = [_sequence_strings(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is kinds.MAX_REPEAT and value[1] == 1:
        inner = _sequence_strings(value[2])
        return inner and (inner | {""} if value[0] == 0 else inner)
    return None


def _sequence_strings(parts) -> set[str] | None:
    held = {""}
    for kind, value in parts:
        found = _strings(kind, value)
        if found is None or len(held) * len(found) > MOST_STRINGS:
            return None
        held = {a + b for a in held for b in found}
    return held


def trigram_query(rule: Rule) -> Query:
    """What trigrams (A-Z as a-z) a text must hold to match ``rule``; empty if any text may."""

    def walk(parts) -> Query:
        query, held = [], {""}
        for kind, value in parts:
            found = _strings(kind, value)
            if found is not None and len(held) * len(found) <= MOST_STRINGS:
                held = {a + b for a in held for b in found}
                continue
            query += _clause(held)
            held = found if found is not None else {""}
            if found is None and kind is kinds.SUBPATTERN:
                query += walk(value[3])
            if found is None and kind is kinds.MAX_REPEAT and value[0] > 0:
                query += walk(value[2])
        return query + _clause(held)

    return walk(parser.parse(rule.pattern, re.ASCII))


class TrigramIndex:
    """Which texts hold which of the ``wanted`` trigrams."""

    def __init__(self, wanted: set[bytes]):
        self.number = {t: i for i, t in enumerate(sorted(wanted))}
        self.row = np.full(1 << 24, -1, np.int16)
        for t, i in self.number.items():
            self.row[int.from_bytes(t)] = i
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[ord("A") : ord("Z") + 1] += 32

    def postings(self, texts: pa.Array) -> np.ndarray:
        """True at (trigram, text) if the text holds the trigram."""
        data, at = utf8(texts)
        held = np.zeros((len(self.number), len(texts)), bool)
        if len(data) > 2:
            codes = self.lower[data].astype(np.int32)
            found = self.row[(codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]]
            places = np.flatnonzero(found >= 0)
            owner = np.searchsorted(at, places, "right") - 1
            inside = places + 2 < at[owner + 1]
            held[found[places[inside]], owner[inside]] = True
        return held

    def candidates(self, query: Query, postings: np.ndarray) -> np.ndarray:
        """The texts that satisfy ``query``."""
        all_of = np.ones(postings.shape[1], bool)
        for clause in query:
            any_of = np.zeros_like(all_of)
            for trigrams in clause:
                any_of |= postings[[self.number[t] for t in trigrams]].all(axis=0)
            all_of &= any_of
        return np.flatnonzero(all_of)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """doc_id and ``spans`` of every row of ``docs`` (doc_id, text): kind, start and end of each secret.

    Matches of a rule are leftmost and don't overlap; those of different rules may. Positions
    count code points, the end is exclusive, and spans are in the order of start, then of
    ``rules``. Null and empty texts have no spans. Repeated rows and null ids are kept as they are.
    """
    queries = [trigram_query(r) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex({t for q in queries for clause in q for some in clause for t in some})
        patterns = [r.compiled() for r in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for first, part in slices(batch["text"]):
                texts, postings = part.to_pylist(), index.postings(part)
                found: list[list[tuple]] = [[] for _ in texts]
                for order, (rule, query, pattern) in enumerate(zip(rules, queries, patterns)):
                    for i in index.candidates(query, postings).tolist():
                        for match in pattern.finditer(texts[i] or ""):
                            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                                found[i].append((match.start(), order, match.end()))
                spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in found]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), pa.array(spans, kind)], ["doc_id", "spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
