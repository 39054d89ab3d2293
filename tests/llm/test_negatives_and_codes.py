"""Hard negatives and vector codes against brute force over all rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from fraudlens.llm import hard_negatives, vector_codes
from fraudlens.llm.hard_negatives import embedding_hard_negatives
from fraudlens.llm.vector_codes import embedding_codes

SCHEMA = "vec_id long, embedding array<double>, label int, windows string, code int"


def _table(spark, rows):
    """Vectors with two columns more than needed, whose names the jobs use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


def _odd_rows(size: int, seed: int = 3):
    """Made-up vectors: clusters, equal rows under several ids, repeated rows, missing and infinite values."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, size))
    rows = [(i, (centres[i % 5] + rng.normal(size=size) / 3).tolist(), i % 3) for i in range(160)]
    rows += [(200 + i, rows[7][1], i % 2) for i in range(12)] + rows[10:14]
    rows += [(300, None, 1), (301, [math.nan] * size, 1), (302, [math.inf] * size, 1), (303, [None] * size, 1), (304, [1.0], 1)]
    return rows + [(305, rows[3][1], None), (306, [0.0] * size, 2)]


def _whole(vector):
    return None if vector is None or any(v is None or not math.isfinite(v) for v in vector) else [math.floor(256 * v) for v in vector]


def _negatives(rows, anchors, k=5, percent=80):
    known = {i: (label, _whole(v)) for i, v, label in rows if label is not None and _whole(v)}
    size = Counter(len(v) for _, v in known.values()).most_common(1)[0][0] if known else 0
    known = {i: r for i, r in known.items() if len(r[1]) == size}
    out = []
    for a in (i for i in known if anchors(i)):
        score = {i: sum(x * y for x, y in zip(v, known[a][1])) for i, (_, v) in known.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:k]:
            fit = [i for i in ranked if known[i][0] != known[a][0] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:k])]
    return Counter(out)


@pytest.mark.parametrize("scale", [1.0, 2.0**20, 2.0**24])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 5)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    rows = [(i, v and [x if x is None else x * scale for x in v], label) for i, v, label in _odd_rows(6)]
    df = _table(spark, rows)
    got = hard_negatives.hard_negatives(df, df.where("vec_id % 10 = 0"))
    expected = _negatives(rows, lambda i: i % 10 == 0)
    top = 2**63 - 1
    if scale == 2.0**24:  # scores beyond a long count as the last long; here only that it runs
        assert got.count() > 0 and all(abs(r.positive_score) <= top for r in got.collect())
    else:
        assert Counter(map(tuple, got.collect())) == expected and len(expected) > 50


def test_hard_negatives_of_all_embeddings(spark, tiny):
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    assert Counter(map(tuple, embedding_hard_negatives(spark, tiny).collect())) == _negatives(rows, lambda i: i % 100 == 0)


def test_hard_negatives_without_rows(spark):
    empty = _table(spark, [])
    assert hard_negatives.hard_negatives(empty, empty).count() == 0
    alone = _table(spark, [(1, [1.0, 2.0], 1)])
    assert hard_negatives.hard_negatives(alone, alone).count() == 0
    assert hard_negatives.hard_negatives(alone, empty).count() == 0


def _codes(rows, parts, entries, rounds):
    kept = sorted([(i, v, label) for i, v, label in rows if _whole(v)], key=lambda r: (r[0], r[1]))
    size = Counter(len(v) for _, v, _ in kept).most_common(1)[0][0]
    kept = [r for r in kept if len(r[1]) == size]
    data = np.array([_whole(v) for _, v, _ in kept]).reshape(len(kept), parts, -1)
    books = data[:entries].transpose(1, 0, 2).copy()

    def assign():
        square = [((data[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(parts)]
        return np.array([s.argmin(axis=1) for s in square]).T, sum(s.min(axis=1) for s in square)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(parts):
            for e in set(codes[:, p].tolist()):
                own = data[codes[:, p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    codes, error = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = Counter()
    for (_, _, label), e in zip(kept, error.tolist()):
        by_label[label] += e
    return Counter((i, bytes(c.tolist()).hex(), e, by_label[label], digest) for (i, _, label), c, e in zip(kept, codes, error.tolist()))


@pytest.mark.parametrize(("parts", "entries", "rounds"), [(2, 16, 6), (3, 64, 2), (6, 3, 3), (1, 1, 2)])
def test_vector_codes_equal_brute_force(spark, parts, entries, rounds):
    rows = _odd_rows(6)
    got = vector_codes.vector_codes(_table(spark, rows), parts, entries, rounds)
    assert Counter(map(tuple, got.collect())) == _codes(rows, parts, entries, rounds)


def test_vector_codes_of_all_embeddings(spark, tiny):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    assert Counter(map(tuple, embedding_codes(spark, tiny).collect())) == _codes(rows, 16, 64, 2)


def test_vector_codes_without_rows_or_equal_parts(spark):
    assert vector_codes.vector_codes(_table(spark, [(1, None, 1)])).count() == 0
    with pytest.raises(ValueError):
        vector_codes.vector_codes(_table(spark, [(1, [1.0, 2.0, 3.0], 1)]), parts=2)


def test_bounds_spare_most_comparisons(monkeypatch):
    """After a small move of the entries nearly all rows keep theirs without a look at the others."""
    rng = np.random.default_rng(0)
    rows = rng.integers(-200, 200, (5000, 4))
    book = rows[:64].copy()
    nearest, _ = vector_codes.Nearest.among_all(rows, book, 4)
    moved = book + rng.integers(-1, 2, book.shape)
    compared = []
    monkeypatch.setattr(vector_codes, "distances", lambda a, b: compared.append(len(a) * b.shape[1]) or ((a[:, None] - b) ** 2).sum(axis=2))
    square = nearest.reassign(rows, moved, np.sqrt(((moved - book) ** 2).sum(axis=1)))
    assert (square == ((rows[:, None] - moved) ** 2).sum(axis=2).min(axis=1)).all()
    assert sum(compared) < len(rows) * 64 / 5
