"""Secrets in texts, found through a trigram index.

From each rule's regular expression a Boolean query over trigrams is derived: what any match
must contain. The texts of a batch are indexed by the trigrams that some query names, the
postings are intersected and united as the queries say, and only the texts that remain are
searched with the expression itself. A rule whose matches need no certain trigram is
searched in every text. Each batch is an index segment of its own, so nothing is shuffled
and a lost task only indexes its own rows again.

Spans are code points, end exclusive. A null text is empty and has no spans; repeated rows
are searched one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tastemap.llm.text_arrays import Chunk, byte_map, chunks

#: So many strings at most stand for a part of an expression; beyond it the part counts as open.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its `group` has `least` characters or more."""

    kind: str
    pattern: str
    any_case: bool = False
    group: int = 0
    least: int = 0

    @cached_property
    def expression(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for m in self.expression.finditer(text):
            if m.end(self.group) - m.start(self.group) >= self.least:
                yield m.span()


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


# From an expression to its query. A query is True (no condition), a trigram, or a tuple of
# "and" or "or" and the queries below.
def _all(kind: str, parts: list) -> object:
    free = [p for p in parts if p is not True]
    if kind == "or" and len(free) < len(parts) or not free:
        return True
    return free[0] if len(free) == 1 else (kind, *free)


def _spelled(strings: set[str]) -> object:
    """What a text must contain to hold one of the strings."""
    found = []
    for s in sorted(strings):
        raw = s.encode("utf-8", "surrogatepass")
        found.append(_all("and", [raw[i:i + 3] for i in range(len(raw) - 2)]))
    return _all("or", found)


def _part(code: object, value: object) -> tuple[set[str] | None, object]:
    """All strings that a part matches, if they are few, and the query of what it needs."""
    if code is op.LITERAL:
        return {chr(value).lower() if value < 128 else chr(value)}, True
    if code is op.IN and all(c in (op.LITERAL, op.RANGE) for c, _ in value):
        ranges = [(v, v) if c is op.LITERAL else v for c, v in value]
        if sum(b - a + 1 for a, b in ranges) <= MOST_STRINGS:
            return {_part(op.LITERAL, x)[0].pop() for a, b in ranges for x in range(a, b + 1)}, True
    if code is op.SUBPATTERN:
        return _sequence(value[3])
    if code is op.BRANCH:
        ways = [_sequence(way) for way in value[1]]
        if all(strings is not None for strings, _ in ways):
            return set().union(*(strings for strings, _ in ways)), True
        return None, _all("or", [query if strings is None else _spelled(strings) for strings, query in ways])
    if code in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if strings is not None and (least, most) == (0, 1):
            return strings | {""}, True
        return None, True if not least else query if strings is None else _spelled(strings)
    if code is op.AT:
        return {""}, True
    return None, True


def _sequence(parts: object) -> tuple[set[str] | None, object]:
    run, needs, whole = {""}, [], True
    for code, value in parts:
        strings, query = _part(code, value)
        if strings is None or len(run) * len(strings) > MOST_STRINGS:
            needs += [_spelled(run), query]
            run, whole = strings or {""}, False
        else:
            run = {a + b for a, b in product(run, strings)}
    return (run, True) if whole else (None, _all("and", [*needs, _spelled(run)]))


def trigram_query(rule: Rule) -> object:
    """The trigrams, in lower case, that every text with a match has; True if none is certain."""
    strings, query = _sequence(_parser.parse(rule.pattern))
    return query if strings is None else _spelled(strings)


def _named(query: object) -> set[bytes]:
    if isinstance(query, tuple):
        return set().union(*map(_named, query[1:]))
    return {query} if isinstance(query, bytes) else set()


class Postings:
    """For each trigram of interest, the texts of a chunk that have it."""

    def __init__(self, chunk: Chunk, wanted: np.ndarray):
        data = byte_map(separators=b"")[chunk.data].astype(np.uint32)
        codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if len(data) > 2 else np.zeros(0, np.uint32)
        at = np.flatnonzero(wanted[codes])
        self.codes, self.count = codes[at], len(chunk.bounds) - 1
        self.texts = np.searchsorted(chunk.bounds, at, "right") - 1

    def match(self, query: object) -> np.ndarray:
        """Numbers of the texts that fulfil a query, ascending."""
        if query is True:
            return np.arange(self.count)
        if isinstance(query, bytes):
            return np.unique(self.texts[self.codes == int.from_bytes(query, "big")])
        return reduce(np.intersect1d if query[0] == "and" else np.union1d, map(self.match, query[1:]))


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add `spans`: an array of (kind, start, end) in the order of start, then of the rules.

    The text is left out of the result; all other columns stay. A column named as `spans`
    is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, spans)]
    queries = [trigram_query(rule) for rule in rules]
    codes = np.array(sorted(int.from_bytes(t, "big") for t in set().union(*map(_named, queries))), np.uint32)
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(1 << 24, bool)
        wanted[codes] = True
        for batch in batches:
            texts, found = batch.column(batch.num_columns - 1), []
            for chunk in chunks(texts):
                index, whole = Postings(chunk, wanted), texts[chunk.rows].to_pylist()
                here = [[] for _ in whole]
                for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                    for i in index.match(query):
                        here[i] += [(start, order, end) for start, end in rule.spans(whole[i] or "")]
                found += [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(x)] for x in here]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, span_type)], [*batch.schema.names[:-1], spans])

    given = docs.select(*kept, F.col(text).alias("\x00text"))
    out = T.StructType([*(docs.schema[c] for c in kept), T.StructField(spans, T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    return given.mapInArrow(search, out)
