"""Toxicity scores for documents, learned by weak supervision.

Many voters look at each text: a lexicon of insults per language, and patterns
(word beginnings and whole words) picked by how they part a bounded set of
labelled documents. A generative label model estimates over all documents how
often each voter fires on toxic and on clean texts, and which voters repeat each
other. Its posterior labels then train a linear classifier over a wider set of
patterns, which scores every document from its text alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored

# Common insults, one voter per language.
LEXICON = {
    "en": "idiot moron stupid loser scum trash clown pathetic worthless disgusting imbecile dumb bastard bitch asshole".split(),
    "de": "idiot arschloch dummkopf trottel abschaum hurensohn schlampe vollpfosten wichser missgeburt".split(),
    "fr": "idiot connard connasse salope ordure abruti crétin imbécile minable débile".split(),
    "es": "idiota imbécil estúpido estúpida basura gilipollas cabrón pendejo escoria asqueroso".split(),
}
PREFIXES = (3, 4, 5)
WORD = re.compile(r"[^\W\d_]+")
MAX_LABELLED = 20_000  # labelled documents that the patterns and the classifier are fitted on
PATTERNS = 512  # patterns that the classifier weighs
PATTERN_VOTERS = 48
ROUNDS = 5  # of the label model
ANNOTATOR_LOG_ODDS = 4.0  # how far a given label is trusted
_KEPT_WORDS = 300_000


def _cues(word: str) -> set[str]:
    """The beginnings of a word, and the word itself with an end mark."""
    return {word[:n] for n in PREFIXES if len(word) >= n} | {word + "$"}


class _Matcher(dict):
    """Which of some cues the words of a text have; remembers the words it has seen."""

    def __init__(self, cues: dict[str, tuple[int, ...]]):
        self._cues = cues

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = tuple(i for cue in _cues(word) for i in self._cues.get(cue, ()))
        if len(self) >= _KEPT_WORDS:
            self.clear()
        self[word] = found
        return found

    def __call__(self, text: str | None) -> set[int]:
        words = set(WORD.findall((text or "").lower()))
        return set().union(*map(self.__getitem__, words))


@dataclass
class ToxicityModel:
    """Patterns with their weights. ``score`` gives 0 to 1, higher for texts more likely toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -3.0

    def score(self, text: Column) -> Column:
        """Score a text column; NULL and empty texts get the score of a text without any pattern."""
        cues = {cue: (i,) for i, cue in enumerate(self.weights)}
        weights, bias = np.array([*self.weights.values(), 0.0]), self.bias

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            match = _Matcher(cues)
            total = np.array([weights[sorted(match(t))].sum() if t else 0.0 for t in texts]) + bias
            return pd.Series(1 / (1 + np.exp(-np.clip(total, -30, 30))))

        return scored(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """``text`` and ``toxic`` (0/1) of at most ``limit`` labelled documents, half of each class if there are enough.

    Chosen by a hash of the id, so a rerun takes the same ones. Labels that are
    NULL or name no document are left out. The chosen labels are few enough to
    be sent to every task, so the texts are not shuffled.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    halves = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit // 2) for c in (0, 1)]
    chosen = halves[0].union(halves[1]).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _cue_counts(sample: DataFrame) -> DataFrame:
    """Number of toxic and of clean documents with each cue."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())

        def table() -> pd.DataFrame:
            both = [pd.DataFrame({"cue": list(c), "toxic": t, "n": list(c.values())}) for t, c in enumerate(seen)]
            return pd.concat(both).astype({"cue": str, "toxic": "int32", "n": "int64"})

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                cues: set[str] = set()
                for word in set(WORD.findall((text or "").lower())):
                    cues |= _cues(word)
                seen[toxic].update(cues)
                if len(seen[0]) + len(seen[1]) > _KEPT_WORDS:
                    yield table()
                    seen[0].clear(), seen[1].clear()
        yield table()

    counts = sample.mapInPandas(count, "cue string, toxic int, n long")
    return counts.groupBy("cue").agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("n1"), F.sum(F.expr("if(toxic = 0, n, 0)")).alias("n0"))


def telling_cues(sample: DataFrame, limit: int = PATTERNS) -> tuple[list[tuple[str, float, float]], int, int]:
    """Cues that are much more frequent in toxic documents, with their rates there and in clean ones.

    Also returns how many documents of either class there are. Of cues that
    start alike and occur in equally many documents only the shortest is kept.
    """
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    rate1, rate0 = (F.col("n1") + 0.1) / (n1 + 1), (F.col("n0") + 0.5) / (n0 + 1)
    gain = F.col("n1") * F.log(rate1 / rate0)
    rows = _cue_counts(sample).where((F.col("n1") >= 2) & (rate1 > 5 * rate0)).orderBy(gain.desc(), F.length("cue"), "cue").limit(4 * limit).collect()
    kept: dict[tuple, tuple[str, float, float]] = {}
    for r in rows:
        kept.setdefault((r["cue"][:3], r["n1"], r["n0"]), (r["cue"], (r["n1"] + 0.1) / (n1 + 1), (r["n0"] + 0.5) / (n0 + 1)))
    return list(kept.values())[:limit], n1, n0


class LabelModel:
    """How often voters fire on toxic and on clean documents, and how they depend on each other.

    Votes are bits; one more voter fires where no other does. A document's
    log-odds are the sum of its voters' log ratios, each divided by the number of
    voters that say the same (one plus its correlations with the others, given
    the class).
    """

    def __init__(self, toxic: np.ndarray, clean: np.ndarray, prior: float):
        self.toxic, self.clean, self.prior = toxic, clean, prior
        self.share = np.ones(len(toxic))

    @staticmethod
    def fired(votes: np.ndarray, voters: int) -> np.ndarray:
        bits = (votes[:, None] >> np.arange(voters - 1)) & 1
        return np.column_stack([bits, votes == 0]).astype(float)

    def log_odds(self, votes: np.ndarray) -> np.ndarray:
        weights = self.share * np.log(self.toxic / self.clean)
        return self.fired(votes, len(weights)) @ weights + np.log(self.prior / (1 - self.prior))

    def refit(self, patterns: DataFrame) -> None:
        """One round of expectation and maximisation over ``votes``, ``count`` of all documents.

        Each task adds up its own part; only sums of fixed size come back.
        """
        size = len(self.toxic)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((2, size + 1, size + 1))
            for batch in batches:
                votes, count = batch["votes"].to_numpy(), batch["count"].to_numpy(float)
                fired = np.column_stack([self.fired(votes, size), np.ones(len(votes))])
                p = 1 / (1 + np.exp(-np.clip(self.log_odds(votes), -30, 30)))
                total += [fired.T @ (fired * (count * w)[:, None]) for w in (1 - p, p)]
            yield pd.DataFrame({"part": [total.ravel().tolist()]})

        parts = patterns.mapInPandas(sums, "part array<double>").select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("s"))
        total = np.zeros(2 * (size + 1) ** 2)
        for r in parts.collect():
            total[r["pos"]] = r["s"]
        clean, toxic = total.reshape(2, size + 1, size + 1)
        seen = [np.clip((m[-1, :-1] + 0.5 * r) / (m[-1, -1] + 1), 1e-5, 1 - 1e-5) for m, r in ((clean, self.clean), (toxic, self.toxic))]
        self.clean, self.toxic = seen
        self.prior = float(np.clip(toxic[-1, -1] / max(total[[size * (size + 2), -1]].sum(), 1), 1e-4, 0.5))
        both = toxic[:-1, :-1] / max(toxic[-1, -1], 1) - np.outer(self.toxic, self.toxic)
        spread = np.sqrt(self.toxic * (1 - self.toxic))
        related = np.clip(both / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(related, 1)
        self.share = 1 / np.where(related > 0.1, related, 0).sum(axis=1).clip(1)


def fit_toxicity(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> ToxicityModel:
    """Fit a :class:`ToxicityModel` on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    At most ``limit`` labelled documents choose the patterns and train the
    classifier; the label model counts the votes on all documents. Without
    labels of both classes only the lexicon votes.
    """
    sample = stored(labelled_sample(docs, labels, limit), "labelled")
    cues, n1, n0 = telling_cues(sample)
    words = {cue for words in LEXICON.values() for w in words for cue in [w + "$"]}
    if not cues or not n0:
        return ToxicityModel(dict.fromkeys(sorted(words), 4.0), -3.0)
    voters = {cue: (len(LEXICON) + i,) for i, (cue, _, _) in enumerate(cues[:PATTERN_VOTERS])}
    for i, lexicon in enumerate(LEXICON.values()):
        for w in lexicon:
            voters[w + "$"] = (i, *voters.get(w + "$", ()))
    size = len(LEXICON) + min(len(cues), PATTERN_VOTERS) + 1

    @F.pandas_udf("long")
    def votes(texts: pd.Series) -> pd.Series:
        match = _Matcher(voters)
        return pd.Series([sum(1 << i for i in match(t)) if t else 0 for t in texts], dtype="int64")

    every = stored(docs.select(votes("text").alias("votes")).groupBy("votes").count(), "votes")
    features = {cue: (i,) for i, cue in enumerate(dict.fromkeys([c for c, _, _ in cues] + sorted(words)))}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vote, match = _Matcher(voters), _Matcher(features)
        for b in batches:
            yield pd.DataFrame({"toxic": b["toxic"], "votes": [sum(1 << i for i in vote(t)) for t in b["text"]], "features": [sorted(match(t)) for t in b["text"]]})

    known = sample.mapInPandas(encode, "toxic int, votes long, features array<int>").toPandas()  # at most ``limit`` rows
    truth, seen = known["toxic"].to_numpy(), LabelModel.fired(known["votes"].to_numpy(), size)
    rates = [(seen[truth == c].sum(axis=0) + 0.2) / ((truth == c).sum() + 1) for c in (1, 0)]
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    model = LabelModel(rates[0], rates[1], float(np.clip(share, 1e-3, 0.5)))
    for _ in range(ROUNDS):
        model.refit(every)
    odds = model.log_odds(known["votes"].to_numpy()) + np.where(truth == 1, ANNOTATOR_LOG_ODDS, -ANNOTATOR_LOG_ODDS)
    target = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    weight = np.where(truth == 1, share / max(n1, 1), (1 - share) / n0) * len(truth)
    weights, bias = _logistic(known["features"], len(features), target, weight)
    return ToxicityModel(dict(zip(features, weights.tolist())), bias)


def _logistic(rows: pd.Series, size: int, target: np.ndarray, weight: np.ndarray, penalty: float = 0.05) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on sets of features, by Newton's method."""
    x = np.zeros((len(rows), size + 1), np.float32)
    x[:, -1] = 1
    for i, found in enumerate(rows):
        x[i, found] = 1
    ridge = np.full(size + 1, penalty)
    ridge[-1] = 1e-3
    w = np.zeros(size + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - target)) + ridge * w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None].astype(np.float32)).T @ x + np.diag(ridge)
        w -= np.clip(np.linalg.solve(curve.astype(float), slope), -2, 2)
    return w[:-1], float(w[-1])


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the ids, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; labels of held-out documents play no part in the fit."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
