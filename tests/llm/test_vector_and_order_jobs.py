"""Vector searches, shuffles into shards, training order and quote links on small rows."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import exact_search, neighbours, sharding, training_order
from fraudlens.llm import vectors as search_parts
from fraudlens.llm.permutation import permuted
from fraudlens.llm.quotes import linked_messages, quote_levels

VECTORS = "vec_id long, embedding array<float>, score string"


def brute_force(ids, rows, asked, k):
    out = {}
    for q in asked:
        score = rows @ rows[ids.index(q)]
        order = sorted((i for i in range(len(ids)) if ids[i] != q), key=lambda i: (-score[i], ids[i]))[:k]
        out[q] = [(ids[i], score[i]) for i in order]
    return out


def vector_table(spark, rows):
    odd = [(-1, None, "x"), (None, [1.0] * 8, "x"), (-2, [float("nan")] * 8, "x"), (-3, [None] * 8, "x"), (-4, [1.0, 2.0], "x"), (-5, [], "x")]
    table = [(i, [float(x) for x in r], "x") for i, r in enumerate(rows)]
    return spark.createDataFrame(table + table[:3] + odd, VECTORS)


def found_by(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_exact_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = np.round(np.vstack([rng.normal(c, 2, (400, 8)) for c in (-9, 0, 9)] + [np.tile(rng.normal(3, 1, 8), (300, 1))]))
    vectors = vector_table(spark, rows)
    asked = list(range(0, 1500, 50))
    found = found_by(exact_search.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5))
    assert found == brute_force(list(range(1500)), rows, asked, 5)
    few = vectors.where("vec_id between 0 and 2")
    assert {q: len(f) for q, f in found_by(exact_search.top_inner_products(few, few, 5)).items()} == {0: 2, 1: 2, 2: 2}
    assert exact_search.top_inner_products(vectors.limit(0), vectors, 5).isEmpty()


def test_probed_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = np.float32(rng.normal(0, 1, (3000, 8)) * rng.uniform(0.5, 2, (3000, 1))).astype(float)
    vectors = vector_table(spark, rows).union(spark.createDataFrame([(-20, [0.0] * 8, "zero")], VECTORS))
    found = found_by(neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20))
    expected = brute_force(list(range(3000)), rows, range(0, 3000, 20), 20)
    assert found.keys() == expected.keys()
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in e}) for q, e in expected.items())
    assert hits >= 0.9 * 20 * len(expected)
    assert all(s == pytest.approx(rows[q] @ rows[v], abs=1e-12) for q, f in found.items() for v, s in f)
    few = vectors.where("vec_id between 0 and 4")
    assert all(len(f) == 4 for f in found_by(neighbours.nearest_neighbours(few, few, 20)).values())
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors, 5).isEmpty()


def test_probed_search_fills_every_rank_in_sparse_regions(spark):
    rng = np.random.default_rng(4)
    clusters = np.repeat(rng.normal(0, 1, (8, 8)), 375, axis=0) + rng.normal(0, 1e-4, (3000, 8))
    rows = np.vstack([clusters, rng.normal(0, 1, (40, 8))])
    vectors = vector_table(spark, rows / np.linalg.norm(rows, axis=1)[:, None])
    found = found_by(neighbours.nearest_neighbours(vectors, vectors.where("vec_id >= 3000 or vec_id % 100 = 0"), 20))
    assert len(found) == 70 and {len(f) for f in found.values()} == {20}


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_keyed_permutation_uses_every_place_once(size):
    places = permuted(np.arange(size), size, 5, 1)
    assert sorted(places.tolist()) == list(range(size))
    assert size < 17 or places.tolist() != permuted(np.arange(size), size, 5, 2).tolist()


def test_shards_have_exact_sizes_and_keep_every_row(spark):
    df = spark.range(0, 1003, 1, 7).select("id", F.lit(None).cast("string").alias("slot"), F.lit("x").alias("_place0"))
    rows = sharding.shuffle_into_shards(df, 4, seed=3).collect()
    assert sorted(r["id"] for r in rows) == list(range(1003))
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert {s: sorted(x) == list(range(len(x))) for s, x in slots.items()} == dict.fromkeys(range(4), True)
    assert sorted(map(len, slots.values())) == [250, 251, 251, 251]
    assert sharding.shuffle_into_shards(df.limit(0), 4).isEmpty()


def test_counts_of_all_partitions_fill_the_shards():
    rows, room = np.array([5, 0, 40, 7, 100]), np.array([51, 51, 50])
    drawn = [sharding.sent_counts(p, rows, room, 9) for p in range(5)]
    assert [int(sent.sum()) for sent, _ in drawn] == rows.tolist()
    assert np.array_equal(sum(sent for sent, _ in drawn), room)
    assert all(np.array_equal(before, sum((d[0] for d in drawn[:p]), np.zeros(3, int))) for p, (_, before) in enumerate(drawn))


def test_large_draws_follow_the_same_distribution():
    rng = np.random.default_rng(6)
    by_mode = [sharding.hypergeometric(rng, 300, 700, 100, large=0) for _ in range(4000)]
    assert np.mean(by_mode) == pytest.approx(30, abs=0.4) and np.var(by_mode) == pytest.approx(18.9, rel=0.12)


def test_training_order_restores_every_document(spark, tmp_path):
    texts = [None, "", "one two three", "long " * 700, " mixed  blanks \n\n é漢 ", "end"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    ranks = training_order.read_ranks()
    index = training_order.write_training_order(docs, f"{tmp_path}/out", ranks, length=16, shard_rows=8).collect()
    assert sorted(r["slot"] for r in index) == list(range(len(index)))
    assert {r["offset"] for r in index} <= {33 * i for i in range(8)}
    read = {r["slot"]: r["tokens"] for r in training_order.read_training_order(spark, f"{tmp_path}/out", 0, 16, 8).collect()}
    later = training_order.read_training_order(spark, f"{tmp_path}/out", 11, 16, 8).collect()
    assert {r["slot"]: r["tokens"] for r in later} == {s: t for s, t in read.items() if s >= 11}
    by_token = {i: t for t, i in ranks.items()}
    ordered = sorted(index, key=lambda r: (r["doc_ids"][0], r["doc_ids"][-1]))
    whole = Counter(i for r in index for i in read[r["slot"]][: r["n_tokens"]])
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=training_order.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter(i for t in texts for i in [*plain.encode_ordinary(t or ""), training_order.END_OF_TEXT])
    assert whole == expected and ordered
    first = next(r for r in index if r["doc_ids"][:3] == [0, 1, 2])
    assert b"".join(by_token.get(i, b"|") for i in read[first["slot"]]).startswith(b"||one two three|long")


# These messages are made up for the tests.
def test_quote_levels():
    text = "Hello\nAnn wrote:\n> one\n>> deep\n> > deeper\nmy answer\n>"
    assert quote_levels(text) == [(0, "Hello"), (1, "one"), (2, "deep\ndeeper"), (0, "my answer")]
    assert quote_levels(None) == quote_levels("") == []


def test_messages_follow_what_they_quote(spark):
    rows = [
        ("t", 0, "user", "First question\nwith two lines"),
        ("t", 1, "user", "Another   topic"),
        ("t", 2, "assistant", "Bob wrote:\n> first question\n> with two LINES\nAn answer"),
        ("t", 3, "user", "> another topic\nReply"),
        ("t", 4, "user", "> An answer\n>> First question\nThanks"),
        ("t", 5, "user", "> never written\nHm"),
        ("u", 1, "user", "> First question\nOther thread"),
        ("t", 4, "user", "> An answer\n>> First question\nThanks"),
        (None, 3, "user", None),
    ]
    df = spark.createDataFrame(rows, "thread string, turn int, role string, text string")
    found = {(r["thread"], r["turn"]): (r["text"], r["parent"], r["root"], r["depth"]) for r in linked_messages(df).collect()}
    assert found["t", 2] == ("An answer", 0, 0, 1) and found["t", 3] == ("Reply", 1, 1, 1)
    assert found["t", 4] == ("Thanks", 2, 0, 2) and found["t", 5] == ("Hm", None, 5, 0)
    assert found["u", 1] == ("Other thread", None, 1, 0) and found[None, 3] == (None, None, 3, 0)
    assert linked_messages(df).count() == len(rows) and linked_messages(df.limit(0)).isEmpty()


# These messages are made up for the tests.
def test_parts_of_a_message_are_found(spark):
    mail = "Dear all,\n\nthe first part\nhas two lines\n\nthe second part\nhas two as well\n\nBye"
    rows = [
        (0, "Dear all,\n\nsomething else"),
        (1, mail),
        (2, "> the first part has\n> two lines\nOne paragraph, wrapped anew"),
        (3, "> the first part\n> has two lines\n>\n> the second part\n> has two as well\nTwo paragraphs"),
        (4, "> has two lines\n>\n> the second part\nLines of two paragraphs"),
        (5, "> Dear all,\n>\n> the first part\nThe latest source counts"),
    ]
    df = spark.createDataFrame([("t", turn, "user", text) for turn, text in rows], "thread string, turn int, role string, text string")
    assert {r["turn"]: r["parent"] for r in linked_messages(df).collect()} == {0: None, 1: None, 2: 1, 3: 1, 4: 1, 5: 1}


# These messages are made up for the tests.
def test_deeper_quotes_link_where_nearer_ones_are_unknown(spark):
    rows = [
        (0, "First question"),
        (1, "Second question"),
        (2, ">> First question\nOnly a deep quote"),
        (3, "> never written\n>> Second question\n>>> First question\nThe nearest known one"),
        (4, "> First question\n>> Second question\nLevel one is known"),
    ]
    df = spark.createDataFrame([("t", turn, "user", text) for turn, text in rows], "thread string, turn int, role string, text string")
    assert {r["turn"]: r["parent"] for r in linked_messages(df).collect()} == {0: None, 1: None, 2: 0, 3: 1, 4: 0}


# These messages are made up for the tests.
def test_the_longest_quoted_part_decides_and_greetings_link_nothing(spark):
    rows = [
        (0, "Hello,\nshall we move the meeting to Tuesday or is that too late for you? Please say\nyes"),
        (1, "yes"),
        (2, "> Hello, shall we move the meeting\n> to Tuesday or is that too late for you? Please say\n> yes\nFine"),
        (3, "> Hello,\n> this was said elsewhere\nA quote from outside"),
        (4, "> yes\nAll that a message says"),
    ]
    df = spark.createDataFrame([("t", turn, "user", text) for turn, text in rows], "thread string, turn int, role string, text string")
    assert {r["turn"]: r["parent"] for r in linked_messages(df).collect()} == {0: None, 1: None, 2: 0, 3: None, 4: 1}


def test_whole_scores_are_exact_however_large(spark, monkeypatch):
    monkeypatch.setattr(search_parts, "QUERY_ROWS", 5)  # several tasks for each block
    rng = np.random.default_rng(3)
    rows = [[float(x) for x in r] for r in rng.normal(0, 1, (120, 4))]
    rows += [[2.0**22 + i / 256, 2.0**21 + i % 7, 1 / 256, -0.001] for i in range(60)]
    rows += [[3e9, -3e9, 1.0, 0.0], [3e9, 3e9, 0.5, 1 / 256], [1e300, 0.0, 0.0, 1.0], [-1e300, 0.0, 0.0, 1.0], [1.7e308, 1.0, 0.0, 0.0]]
    whole = [[math.floor(Fraction(x) * 256) for x in r] for r in rows]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = found_by(exact_search.top_inner_products(vectors, vectors, 5, scale=256))
    largest = 2**63 - 1
    for q, own in enumerate(whole):
        scores = [(-max(-largest, min(largest, sum(a * b for a, b in zip(own, r)))), i) for i, r in enumerate(whole) if i != q]
        assert found[q] == [(i, -s) for s, i in sorted(scores)[:5]]
