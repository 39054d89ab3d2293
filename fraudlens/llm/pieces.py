"""Encode texts with a SentencePiece vocabulary, and decode them.

A text is cut into the pieces of the vocabulary with the largest sum of scores.
Most texts are encoded where they are. A giant one is cut into chunks that are
worked on apart: a chunk's state is how far the last piece before it reaches into
it, and its transfer matrix has the best score from every state at its start to
every state at its end. Products of these matrices, with maximum for sum and sum
for product, are associative and give the best score of each state at each border.
With these a chunk knows from where each of its end states is best reached, which
fixes the states from the end of the text back; every chunk then finds its own
pieces between its two states. The ids are those of the text cut as a whole, ties included.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.common import read_table, stored

SPACE = "▁"  # stands for a blank in pieces
MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 1 << 16  # longer texts are cut into chunks
RANKED_PIECE = -(2.0**24)  # score of a piece of a byte-pair file, before its rank
UNKNOWN = -(2.0**30)  # score of a character that is no piece and is written as bytes
_KEPT_WORDS = 100_000


def _tree(pieces: dict[str, tuple[int, float]]) -> dict[str, list]:
    """Pieces by their characters: for each one the score and id of the piece that ends there, and what may follow."""
    tree: dict[str, list] = {}
    for piece, (number, score) in pieces.items():
        below = tree
        for char in piece[:-1]:
            node = below.setdefault(char, [-np.inf, -1, None])
            node[2] = below = {} if node[2] is None else node[2]
        below.setdefault(piece[-1], [-np.inf, -1, None])[:2] = score, number
    return tree


class Pieces:
    """A vocabulary: pieces with ids and scores, and 256 byte pieces for everything else.

    Words are encoded apart and remembered where no piece can reach across: before
    a blank, and around line breaks, unless the vocabulary has such pieces.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.longest = max(map(len, pieces), default=1)
        self._tree = _tree(pieces)
        spans = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces)
        self._words = re.compile(r".+" if spans else rf"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+", re.DOTALL)
        self._known: dict[str, bytes] = {}  # ids of words seen

    @classmethod
    def load(cls, path: str | None = None) -> Pieces:
        """Read a model file; by default the one in the folder that TOKENIZER_DIR names.

        Scores of a byte-pair file are the ranks of its merges, whole numbers that say
        nothing about how likely a piece is: the largest sum of them would avoid long
        pieces. There every piece costs the same, so a text gets the fewest pieces
        possible, and the ranks decide between equally many.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        scores = np.array([model.get_score(i) for i in plain], float)
        if (scores == np.floor(scores)).all():
            scores += RANKED_PIECE
        return cls({model.id_to_piece(i): (i, s) for i, s in zip(plain, scores.tolist())}, [i for i in ids if model.is_byte(i)])

    @staticmethod
    def marked(text: str) -> str:
        """The text as it is cut: a blank in front, and marks for blanks."""
        return SPACE + text.replace(" ", SPACE) if text else ""

    def encode(self, marked: str) -> bytes:
        """Ids of the best pieces of a marked text, as 32-bit numbers."""
        known = self._known
        return b"".join([known.get(w) or self._word(w)[1] for w in self._words.findall(marked)])

    def _word(self, word: str) -> tuple[float, bytes]:
        end = len(word)
        best, back, last = [0.0] + [-np.inf] * end, [0] * (end + 1), [-1] * (end + 1)
        for i in range(end):
            here, j, longer = best[i], i, self._tree
            while longer and j < end and (node := longer.get(word[j])):
                score, piece, longer = node
                j += 1
                if here + score > best[j]:
                    best[j], back[j], last[j] = here + score, i, piece
            if here + UNKNOWN > best[i + 1] and word[i] not in self.pieces:
                best[i + 1], back[i + 1], last[i + 1] = here + UNKNOWN, i, -1
        ids = array("i")
        while end:
            start = back[end]
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids.extend(self.byte_ids[b] for b in reversed(word[start:end].encode("utf-8", "replace")))
            end = start
        out = best[-1], ids[::-1].tobytes()
        if len(word) <= 64:
            if len(self._known) >= _KEPT_WORDS:
                self._known.clear()
            self._known[word] = out[1]
        return out

    def _reach(self, text: str, entries: int, border: int) -> np.ndarray:
        """Best score from each of the first ``entries`` places to each place from ``border`` on."""
        best = np.full((len(text) + self.longest + 1, entries), -np.inf)
        best[np.arange(entries), np.arange(entries)] = 0
        for i in range(border):
            if text[i] not in self.pieces:
                best[i + 1] = np.maximum(best[i + 1], best[i] + UNKNOWN)
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                if found := self.pieces.get(text[i:j]):
                    best[j] = np.maximum(best[j], best[i] + found[1])
        return best[border : border + self.longest].T

    def transfer(self, text: str, border: int) -> np.ndarray:
        """The transfer matrix of a chunk that ends at ``border``; the text goes on for one piece.

        Between the first and the last place that no piece crosses, there is one
        best way for all states, so only the ends are worked out for each state.
        """
        ends = [m.end() for m in self._words.finditer(text)]
        first = next((e for e in ends if self.longest <= e < border), None)
        if first is None:
            return self._reach(text, self.longest, border)
        last = max(e for e in ends if e < border)
        head = self._reach(text[:first], self.longest, first)[:, :1]
        middle = sum(self._word(w)[0] for w in self._words.findall(text[first:last]))
        return head + middle + self._reach(text[last:], 1, border - last)

    def entries(self, text: str, border: int, scores: np.ndarray) -> list[int]:
        """For each state at a chunk's end, the state at its start that the best way there comes from.

        ``scores`` has the best score from the start of the text to each state at the
        chunk's start. As in a text cut as a whole, the longest last piece wins ties.
        """
        uncrossed = next((m.end() for m in self._words.finditer(text) if self.longest <= m.end() < border), None)
        stop = border if uncrossed is None else uncrossed
        best = np.concatenate([scores, np.full(stop + 1, -np.inf)]).tolist()
        source = [*range(len(scores)), *[0] * (stop + 1)]
        for i in range(stop):
            if text[i] not in self.pieces and best[i] + UNKNOWN > best[i + 1]:
                best[i + 1], source[i + 1] = best[i] + UNKNOWN, source[i]
            for j in range(i + 1, min(len(text), i + self.longest) + 1):
                if (found := self.pieces.get(text[i:j])) and best[i] + found[1] > best[j]:
                    best[j], source[j] = best[i] + found[1], source[i]
        return source[border : border + self.longest] if uncrossed is None else [source[uncrossed]] * self.longest

    def decoder(self) -> list[bytes]:
        """The bytes that each id stands for."""
        table = [b""] * (max([i for i, _ in self.pieces.values()] + self.byte_ids) + 1)
        for piece, (i, _) in self.pieces.items():
            table[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            table[i] = bytes([b])
        return table


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The best scores over two stretches of text in a row."""
    return (a[:, :, None] + b[None]).max(axis=1)


def border_scores(matrices: list[np.ndarray]) -> list[np.ndarray]:
    """The best score from the start of the text to each state at the start of each chunk."""
    start = np.full((1, len(matrices[0])), -np.inf)
    start[0, 0] = 0
    return [scores[0] for scores in accumulate(matrices[:-1], max_plus, initial=start)]


def border_states(entries: list[list[int]]) -> list[int]:
    """How far the best pieces reach over each border, from the start of the text to its end."""
    return list(accumulate(reversed(entries), lambda state, chunk: chunk[state], initial=0))[::-1]


def _id_lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(p) // 4 for p in parts], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def encode_texts(docs: DataFrame, model: Pieces, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``text`` and its piece ids ``ids``, a row for each input row.

    NULL and empty texts have no ids. Other columns are not read.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()
    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, len(b), 256):
                part = b.slice(start, 256)
                ids = _id_lists([model.encode(model.marked(t or "")) for t in part.column("text").to_pylist()])
                yield pa.record_batch([part.column("doc_id"), part.column("text"), ids], ["doc_id", "text", "ids"])

    short = rows.where(~giant).mapInArrow(encode, f"doc_id {key}, text string, ids array<int>")
    return short.unionByName(_encode_giants(rows.where(giant), model, chunk_chars))


def _encode_giants(rows: DataFrame, model: Pieces, chunk_chars: int) -> DataFrame:
    longest = model.longest
    size = max(chunk_chars, 2 * longest)
    held = stored(rows.withColumn("row", F.monotonically_increasing_id()), "giants")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for row, text in zip(b["row"], b["text"]):
                marked = model.marked(text)
                for n, start in enumerate(range(0, len(marked), size)):
                    yield pd.DataFrame({"row": [row], "n": [n], "chunk": [marked[start : start + size + longest]], "border": [min(size, len(marked) - start)]})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["row", "n"]].assign(matrix=[model.transfer(t, e).ravel().tolist() for t, e in zip(b["chunk"], b["border"])])

    def scan(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("n")
        scores = border_scores([np.array(m).reshape(longest, longest) for m in chunks["matrix"]])
        return chunks[["row", "n"]].assign(scores=[s.tolist() for s in scores])

    def look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["row", "n"]].assign(entries=[model.entries(t, e, s) for t, e, s in zip(b["chunk"], b["border"], b["scores"])])

    def join(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("n")
        states = border_states(chunks["entries"].tolist())
        return chunks[["row", "n"]].assign(enter=states[:-1], leave=states[1:])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            own = [np.frombuffer(model.encode(t[i : e + o]), np.int32) for t, e, i, o in zip(b["chunk"], b["border"], b["enter"], b["leave"])]
            yield b[["row", "n"]].assign(ids=own)

    chunks = stored(held.select("row", "text").mapInPandas(cut, "row long, n int, chunk string, border int"), "chunks")
    matrices = chunks.mapInPandas(measure, "row long, n int, matrix array<double>")
    scores = matrices.groupBy("row").applyInPandas(scan, "row long, n int, scores array<double>")
    entries = chunks.join(scores, ["row", "n"]).mapInPandas(look_back, "row long, n int, entries array<int>")
    states = entries.groupBy("row").applyInPandas(join, "row long, n int, enter int, leave int")
    traced = chunks.join(states, ["row", "n"]).mapInPandas(trace, "row long, n int, ids array<int>")
    whole = traced.groupBy("row").agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("n", "ids"))), lambda c: c["ids"])).alias("ids"))
    return held.join(whole, "row").select("doc_id", "text", "ids")


def decoded(ids: Column, model: Pieces) -> Column:
    """The text that piece ids stand for (NULL for NULL; ids outside the vocabulary stand for nothing)."""
    table = model.decoder()

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        join = b"".join
        return pd.Series([None if r is None else join([table[i] for i in r.tolist() if i < len(table)]).decode("utf-8", "replace")[1:] for r in rows], dtype=object)

    return decode(ids)


def encoded_documents(docs: DataFrame, model_path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids``, and whether decoding them ``restored`` the text.

    Texts are encoded, decoded and compared in one step and never leave it; only
    giant ones go through the chunks of :func:`encode_texts`.
    """
    model = Pieces.load(model_path)
    table = model.decoder()
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    key = rows.schema["doc_id"].dataType.simpleString()
    giant = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start in range(0, len(b), 256):
                part = b.slice(start, 256)
                texts = [t.as_py() or "" for t in part.column("text")]
                coded = [model.encode(model.marked(t)) for t in texts]
                same = [b"".join([table[i] for i in array("i", c)])[1:] == t.encode("utf-8", "replace") for c, t in zip(coded, texts)]
                counts = pa.array([len(c) // 4 for c in coded], pa.int64())
                yield pa.record_batch([part.column("doc_id"), counts, _id_lists(coded), pa.array(same)], ["doc_id", "n_tokens", "ids", "restored"])

    short = rows.where(~giant).mapInArrow(encode, f"doc_id {key}, n_tokens long, ids array<int>, restored boolean")
    same = decoded(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    long = _encode_giants(rows.where(giant), model, chunk_chars)
    return short.unionByName(long.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("restored")))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as piece ids."""
    return encoded_documents(read_table(spark, folder, "documents"))
