"""Which texts can match a regular expression, from a trigram index.

A pattern is turned into a Boolean query over trigrams that every match must
contain. The index keeps a posting list (the rows that contain it) for each of
these trigrams; intersecting and uniting the lists leaves the candidate rows. A
pattern without mandatory trigrams has no query, and every row is a candidate.

Trigrams are compared with A-Z lower-cased, so one index serves patterns in
either case. Posting lists are built for each batch of rows where the rows are,
so no text and no list is moved between machines.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa

# A run with more alternative spellings than this ends there; its trigrams so far still count.
MAX_SPELLINGS = 64
_SLICE = 1 << 21
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32

# Every group must hold; a group holds if all trigrams of one of its spellings are there.
Query = list[list[frozenset[bytes]]]


def trigram_query(pattern: str) -> Query | None:
    """The trigram query of a pattern, or None if no trigram is mandatory."""
    runs: list[set[str]] = []
    _close(_walk(_parser.parse(pattern), {""}, runs), runs)
    query = []
    for run in runs:
        spellings = [s.lower().encode() for s in run]
        if min(map(len, spellings)) >= 3:
            query.append([frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spellings])
    return query or None


def _close(run: set[str], runs: list[set[str]]) -> set[str]:
    runs.append(run)
    return {""}


def _walk(items, run: set[str], runs: list[set[str]]) -> set[str]:
    """Extend the current run by a sequence; close it where the text is not fixed."""
    for item in items:
        more = _spellings([item])
        if more is not None and len(run) * len(more) <= MAX_SPELLINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        run = _close(run, runs)
        kind, value = item
        if kind is op.SUBPATTERN:
            run = _walk(value[-1], run, runs)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
            run = _close(_walk(value[2], run, runs), runs)
        elif more is not None:
            run = more
    return run


def _spellings(items) -> set[str] | None:
    """All texts that a sequence matches, or None if they are too many to list."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            more = {chr(value)}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            more = {chr(v) for _, v in value}
        elif kind is op.SUBPATTERN:
            more = _spellings(value[-1])
        elif kind is op.BRANCH:
            parts = [_spellings(branch) for branch in value[1]]
            more = None if None in parts else set().union(*parts)
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] is not op.MAXREPEAT and value[1] <= 3:
            once = _spellings(value[2])
            more = once and {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
        elif kind is op.AT:
            more = {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MAX_SPELLINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


class TrigramIndex:
    """Posting lists of the trigrams that some queries ask for."""

    def __init__(self, queries: list[Query | None]):
        wanted = sorted({t for q in queries if q for group in q for spelling in group for t in spelling})
        self._number = {t: i + 1 for i, t in enumerate(wanted)}
        self._table = np.zeros(1 << 24, np.uint16)
        for trigram, i in self._number.items():
            self._table[int.from_bytes(trigram)] = i

    def postings(self, texts: pa.Array) -> dict[bytes, np.ndarray]:
        """Sorted row numbers for each trigram, over a text array."""
        wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        ends = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: ends[-1]]
        rows, numbers = [], []
        for start in range(int(ends[0]), len(data) - 2, _SLICE):
            part = _LOWER[data[start : start + _SLICE + 2]]
            number = self._table[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            at = np.flatnonzero(number)
            row = np.searchsorted(ends, at + start, "right") - 1
            inside = at + start + 3 <= ends[row + 1]
            rows.append(row[inside])
            numbers.append(number[at[inside]])
        row, number = (np.concatenate(x) if x else np.zeros(0, int) for x in (rows, numbers))
        return {t: np.unique(row[number == i]) for t, i in self._number.items()}

    @staticmethod
    def candidates(query: Query | None, postings: dict[bytes, np.ndarray], rows: int) -> np.ndarray:
        """Rows that satisfy the query; all rows without one."""
        left = np.arange(rows)
        for group in query or []:
            either = [_intersect([postings[t] for t in spelling]) for spelling in group]
            left = np.intersect1d(left, np.unique(np.concatenate(either)), assume_unique=True)
        return left


def _intersect(lists: list[np.ndarray]) -> np.ndarray:
    lists = sorted(lists, key=len)
    found = lists[0]
    for other in lists[1:]:
        if not len(found):
            break
        found = np.intersect1d(found, other, assume_unique=True)
    return found
