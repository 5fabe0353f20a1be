"""Encoding and decoding text with SentencePiece vocabularies, with the n best segmentations.

Every way to cut a text into pieces is a path through a lattice. A forward Viterbi pass gives
the best score up to each character. A backward A* search then takes these as its estimate of
what is left; as they are exact, paths come out in order of their score, the best first.

No piece of the vocabulary reaches across the places where texts are cut into words, so the
lattice is searched word by word and words that were seen before cost nothing.

Models that were trained on a BPE vocabulary expect the ids that its merges give, which need not be
the best path. These come from the SentencePiece library, once for each word too.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.words import slices

PIECE_FILE = "piece_bpe_32k.model"
SPACE = "▁"
# Stands for U+2581 in a text itself, which is spelled in bytes, as the piece means a space. No valid text has it.
PLAIN_MARK = "\udc81"
WAYS = 3
# Words up to this length are searched many at a time.
VECTOR_CHARS = 48
AT_ONCE_CHARS = 1 << 15
# Beyond this number of words, only the most frequent are kept, half as many.
CACHED_WORDS = 240_000
# What a worker still knows of them between tasks.
IDLE_WORDS = 80_000
# New words go to the SentencePiece library in lists of this length.
LIBRARY_WORDS = 1 << 13

UNIT = 1 << 20
# Results leave the Python worker after this many characters, as ids take more room than text.
SLICE_CHARS = 1 << 21

_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_SLOT_BITS = 20

Path = tuple[float, tuple[int, ...]]

ALTERNATIVES = "array<struct<score:double,changes:array<struct<piece:int,pieces:int,ids:array<int>>>>>"
ENCODING = f"ids array<int>, score double, alternatives {ALTERNATIVES}, library_ids array<int>, round_trip boolean"


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * _FACTOR >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class PieceLattice:
    """A vocabulary and the search for the best segmentations."""

    def __init__(self, pieces: dict[str, tuple[int, float]], unknown: list[tuple[int, float]], library=None):
        """``pieces``: id and score by text. ``unknown``: id and score of each of the 256 byte pieces.

        ``library`` is the SentencePiece processor of the same vocabulary, if its own ids are wanted.
        """
        self.library = library
        # Scores are multiples of 2**-20, so that sums are exact and equally good ways tie. Else a
        # word like "xxxx..." would send the search through all of them.
        pieces = {p: (i, round(score * UNIT) / UNIT) for p, (i, score) in pieces.items()}
        unknown = [(i, round(score * UNIT) / UNIT) for i, score in unknown]
        self.pieces, self.unknown = pieces, unknown
        self.longest = max(map(len, pieces), default=1)
        crossing = [p for p in pieces if SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1)]
        self.by_spaces = not crossing
        self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+" if not crossing else r"(?s).+")
        spelled = {i: bytes([b]) for b, (i, _) in enumerate(unknown)} | {i: p.replace(SPACE, " ").encode() for p, (i, _) in pieces.items()}
        every = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelled, self.spelled_ends = np.frombuffer(b"".join(every), np.uint8), np.cumsum([0, *map(len, every)])
        codes = [np.frombuffer(p.encode("utf-32-le"), np.uint32).tolist() for p in pieces]
        keys = np.array([reduce(lambda key, c: (key * int(_FACTOR) + c) % (1 << 64), c, 1) for c in codes], np.uint64)
        # A hash table: pieces in order of their slot, where each slot begins, and the most that share one.
        slots = _slot(keys)
        order = np.argsort(slots, kind="stable")
        self.keys = keys[order]
        self.taken = np.bincount(slots, minlength=1 << _SLOT_BITS)
        self.first, self.most_in_slot = (np.cumsum(self.taken) - self.taken).astype(np.int32), int(self.taken.max())
        self.taken = self.taken > 0
        self.key_ids, self.key_scores = (np.array([piece[k] for piece in pieces.values()])[order] for k in (0, 1))
        self.forget()

    @classmethod
    def from_file(cls, path: str) -> PieceLattice:
        """Read a SentencePiece model.

        Unigram models have log probabilities. A BPE model has only the order of its
        merges; by Zipf's law the n-th has a probability in proportion to 1 / n.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        scores = [model.get_score(i) for i in ids]
        if all(s == int(s) for s in scores):
            total = math.log(sum(1 / (n + 1) for n in ids))
            scores = [-math.log(1 - s) - total for s in scores]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        unseen = min(scores) - 10
        unknown = [(model.piece_to_id(f"<0x{b:02X}>"), unseen) for b in range(256)]
        return cls({model.id_to_piece(i): (i, scores[i]) for i in plain}, unknown, model)

    def _edges(self, word: str, end: int) -> list[tuple[int, tuple[int, ...], float]]:
        """Pieces that end at ``end``: their start, ids and score. A character without a piece is written in bytes."""
        found = []
        for start in range(max(0, end - self.longest), end):
            piece = self.pieces.get(word[start:end])
            if piece:
                found.append((start, (piece[0],), piece[1]))
        if word[end - 1] not in self.pieces:
            found.append((end - 1, *self._in_bytes(word[end - 1])))
        return found

    def _in_bytes(self, char: str) -> tuple[tuple[int, ...], float]:
        """Ids and score of a character that is written in bytes."""
        spelled = [self.unknown[b] for b in (SPACE if char == PLAIN_MARK else char).encode("utf-8", "replace")]
        return tuple(i for i, _ in spelled), sum(s for _, s in spelled)

    def best(self, word: str, ways: int = WAYS) -> list[Path]:
        """Score and ids of the ``ways`` best segmentations of a word; fewer if there are fewer."""
        ahead, edges = [0.0], [[]]
        for end in range(1, len(word) + 1):
            edges.append(self._edges(word, end))
            ahead.append(max([ahead[start] + score for start, _, score in edges[end]]))
        out: list[Path] = []
        heap: list[tuple[float, int, float, tuple]] = [(-ahead[-1], len(word), 0.0, ())]
        while heap and len(out) < ways:
            total, at, behind, rest = heapq.heappop(heap)
            if at:
                for start, ids, score in edges[at]:
                    heapq.heappush(heap, (-(ahead[start] + behind + score), start, behind + score, (ids, rest)))
                continue
            path: list[int] = []
            while rest:
                path += rest[0]
                rest = rest[1]
            out.append((-total, tuple(path)))
        return out

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.names: list[str] = []
        self.times = np.zeros(0, np.int64)
        self.searched: dict[tuple[str, int], list[Path]] = {}
        self.score, self.margin = np.zeros(0), np.zeros(0)
        self.ids, self.ends, self.place = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)
        self.library_ids, self.library_ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def keep(self, most: int) -> None:
        """Forget all but the ``most`` words that texts had most often, and all long ones."""
        rows = np.flatnonzero(np.fromiter(map(len, self.names), np.int64, len(self.names)) <= VECTOR_CHARS)
        rows = np.sort(rows[np.argsort(-self.times[rows], kind="stable")[:most]])
        self.names = [self.names[row] for row in rows.tolist()]
        self.numbers, self.place = _Numbers(zip(self.names, range(len(rows)))), np.arange(len(rows))
        self.searched = {(word, ways): paths for (word, ways), paths in self.searched.items() if word in self.numbers}
        self.times, self.score, self.margin = self.times[rows], self.score[rows], self.margin[rows]
        self.ids, _, sizes = _joined(self.ids, self.ends, rows)
        self.ends = np.append(0, np.cumsum(sizes))
        if self.library:
            self.library_ids, _, sizes = _joined(self.library_ids, self.library_ends, rows)
            self.library_ends = np.append(0, np.cumsum(sizes))

    def _learn(self, words: list[str]) -> None:
        """Remember the best ids of new words, their score, and how much worse the second way is."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(lengths, kind="stable")
        names = [words[i] for i in order.tolist()]
        found: list[tuple[np.ndarray, ...]] = []
        start, short = 0, int((lengths <= VECTOR_CHARS).sum())
        while start < short:
            size = len(names[start])
            stop = min(int(np.searchsorted(lengths[order], size, side="right")), start + max(1, AT_ONCE_CHARS // size))
            found.append(self._viterbi(names[start:stop], size))
            start = stop
        for word in names[short:]:
            first, *others = self.best(word, 2)
            margin = first[0] - others[0][0] if others else np.inf
            found.append((np.array([first[0]]), np.array([margin]), np.array([len(first[1])]), np.array(first[1], np.int32)))
        place = np.empty(len(words), np.int64)
        place[order] = len(self.score) + np.arange(len(words))
        self.place = np.append(self.place, place)
        self.names += names
        score, margin, sizes, ids = (np.concatenate(column) for column in zip(*found))
        self.score, self.margin = np.append(self.score, score), np.append(self.margin, margin)
        self.ids, self.ends = np.append(self.ids, ids), np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        if self.library:
            parts = [self._library_ids(names[i : i + LIBRARY_WORDS]) for i in range(0, len(names), LIBRARY_WORDS)]
            sizes, ids = (np.concatenate(column) for column in zip(*parts))
            self.library_ids = np.append(self.library_ids, ids)
            self.library_ends = np.append(self.library_ends, self.library_ends[-1] + np.cumsum(sizes))

    def _library_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids the SentencePiece library gives for each word, and all ids in a row."""
        # A line break keeps the library from putting a space before the word. It leaves two ids, for that space and itself.
        plain = ["\n" + word.replace(SPACE, " ") for word in words]
        own = self.library.encode([word.replace(PLAIN_MARK, SPACE) if PLAIN_MARK in word else word for word in plain], num_threads=1)
        sizes = np.fromiter(map(len, own), np.int64, len(own)) - 2
        return sizes, np.fromiter(chain.from_iterable(ids[2:] for ids in own), np.int32, sizes.sum())

    def _viterbi(self, words: list[str], size: int) -> tuple[np.ndarray, ...]:
        """A forward pass over many words of one size at the same time.

        Gives each word's best score, its lead over the second best, the number of ids, and all ids in a row.

        The second best way to a place ends in another edge than the best one, or in the same edge
        after the second best way to its start.
        """
        n, most = len(words), min(size, self.longest)
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, size).T.astype(np.uint64)
        edge = np.full((most + 1, size, n), -np.inf)  # by length, start and word
        piece = np.full((most + 1, size, n), -1, np.int32)
        key = np.ones((size, n), np.uint64)  # not 0, or a leading U+0000 would not count
        for length in range(1, most + 1):
            key = key[: size - length + 1] * _FACTOR + chars[length - 1 :]
            flat = key.reshape(-1)
            slots = _slot(flat)
            there = np.flatnonzero(self.taken[slots])
            at, wanted = self.first[slots[there]], flat[there]
            for _ in range(self.most_in_slot - 1):
                at = np.minimum(at + (self.keys[at] != wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            there, at = there[hit], at[hit]
            edge[length].reshape(-1)[there] = self.key_scores[at]
            piece[length].reshape(-1)[there] = self.key_ids[at]
            if length == 1:
                missing = np.flatnonzero(piece[1].reshape(-1) < 0)
                codes, which = np.unique(flat[missing] - _FACTOR, return_inverse=True)
                # Characters without a piece are written in bytes; -2, -3, ... stand for them until the end.
                spelled = [self._in_bytes(chr(c)) for c in codes.tolist()]
                if spelled:
                    edge[1].reshape(-1)[missing] = np.array([score for _, score in spelled])[which]
                    piece[1].reshape(-1)[missing] = -2 - which
        every = np.arange(n)
        ahead, second = np.zeros((size + 1, n)), np.full((size + 1, n), -np.inf)
        came = np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            lengths = np.arange(1, min(end, most) + 1)
            ways = ahead[end - lengths] + edge[lengths, end - lengths]
            best = ways.argmax(0)
            came[end], ahead[end] = best + 1, ways[best, every]
            start = end - came[end]
            ways[best, every] = second[start, every] + edge[came[end], start, every]
            second[end] = ways.max(0)
        at, steps = np.full(n, size), []
        while (at > 0).any():
            length = np.where(at > 0, came[at, every], 0)
            at = at - length
            steps.append(np.where(length > 0, piece[length, at, every], -1))
        paths = np.array(steps[::-1]).T
        used = paths != -1
        sizes, ids = used.sum(1), paths[used]
        if spelled:
            sizes, ids = _with_bytes(sizes, ids, [ids for ids, _ in spelled])
        return ahead[size], ahead[size] - second[size], sizes, ids

    def _cut(self, text: str) -> list[str]:
        """A text's words, with spaces as the vocabulary writes them."""
        if not text:
            return []
        marked = text.replace(SPACE, PLAIN_MARK) if SPACE in text else text
        if "  " in marked or marked[0] == " " or not self.by_spaces:
            return self.words.findall(SPACE + marked.replace(" ", SPACE))
        # Where no two spaces meet, splitting gives the same words and is faster.
        return list(filter(None, (SPACE + marked.replace(" ", f" {SPACE}").replace("\n", " \n ")).split(" ")))

    def words_of(self, texts: list[str]) -> list[np.ndarray]:
        """Where what is known of each text's words is stored, until the next call; learns new words."""
        if len(self.numbers) > CACHED_WORDS:
            self.keep(CACHED_WORDS // 2)
        known, numbers = len(self.numbers), []
        for text in texts:
            # Only numbers are kept, as a string for each word would take many times the text's room.
            part = self._cut(text)
            numbers.append(np.fromiter(map(self.numbers.__getitem__, part), np.int32, len(part)))
        if len(self.numbers) > known:
            self._learn(list(islice(self.numbers, known, None)))
        words = [self.place[number] for number in numbers]
        times = np.bincount(np.concatenate(words), minlength=len(self.names)) if words else 0
        self.times = np.append(self.times, np.zeros(len(self.names) - len(self.times), np.int64)) + times
        return words

    def encode_as_library(self, texts: list[str], words: list[np.ndarray]) -> list[np.ndarray]:
        """The ids that the SentencePiece library gives for each text; ``words`` are those of ``words_of``."""
        # The library reads U+2581 as a space, which may join with others.
        return [
            np.array(self.library.encode(text, num_threads=1), np.int32) if SPACE in text else _joined(self.library_ids, self.library_ends, rows)[0]
            for text, rows in zip(texts, words)
        ]

    def encode(self, texts: list[str], ways: int = WAYS, words: list[np.ndarray] | None = None) -> list[tuple[np.ndarray, float, list[tuple[float, list]]]]:
        """For each text the best ids and their score, and for each next best way its score and what it changes.

        A change is the place of the first id it replaces, how many, and the new ids. The
        ``ways`` best segmentations of a text differ from the best in the words whose
        second way costs least, so only those are searched further.
        """
        out = []
        for rows in words or self.words_of(texts):
            ids, starts, sizes = _joined(self.ids, self.ends, rows)
            margin = self.margin[rows]
            cheapest = np.arange(len(margin))
            if 1 < ways <= len(margin):
                cheapest = np.flatnonzero(margin <= np.partition(margin, ways - 2)[ways - 2])
            cheapest = cheapest[np.argsort(margin[cheapest], kind="stable")][: ways - 1]
            combined: list[tuple[float, list]] = [(0.0, [])]
            for i in cheapest[np.isfinite(margin[cheapest])].tolist():
                word = self.names[rows[i]]
                if (word, ways) not in self.searched:
                    self.searched[word, ways] = self.best(word, ways)
                first, *others = self.searched[word, ways]
                changes = [(first[0] - score, (int(starts[i]), int(sizes[i]), list(new))) for score, new in others]
                more = [(loss + extra, [*done, change]) for loss, done in combined for extra, change in changes]
                combined = heapq.nsmallest(ways, combined + more, key=lambda c: c[0])
            score = float(self.score[rows].sum())
            out.append((ids, score, [(score - loss, sorted(done)) for loss, done in combined[1:]]))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for."""
        return _joined(self.spelled, self.spelled_ends, np.asarray(ids, np.int64))[0].tobytes().decode("utf-8", "replace")[1:]


def _with_bytes(sizes: np.ndarray, ids: np.ndarray, spelled: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids of ``spelled`` in place of -2, -3, ...; ``sizes`` are the numbers of ids in each word."""
    marked = np.flatnonzero(ids < 0)
    counts = np.ones(len(ids), np.int64)
    counts[marked] = [len(spelled[-2 - i]) for i in ids[marked].tolist()]
    word = np.repeat(np.arange(len(sizes)), sizes)
    out, starts = np.repeat(ids, counts), np.cumsum(counts) - counts
    for at, i in zip(starts[marked].tolist(), ids[marked].tolist()):
        out[at : at + len(spelled[-2 - i])] = spelled[-2 - i]
    return np.bincount(word, counts, len(sizes)).astype(np.int64), out


def _joined(ids: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of stored words in a row, and where each word's begin and how many they are."""
    sizes = ends[rows + 1] - ends[rows]
    starts = np.cumsum(sizes) - sizes
    return ids[np.repeat(ends[rows] - starts, sizes) + np.arange(sizes.sum())], starts, sizes


@lru_cache(maxsize=2)
def piece_lattice(path: str) -> PieceLattice:
    """The lattice of a model file, kept while the Python worker lives."""
    return PieceLattice.from_file(path)


def encode_pieces(df: DataFrame, model_path: str, text: str = "text", into: str = "encoding", ways: int = WAYS) -> DataFrame:
    """Add the struct ``into``: ids and score of the best segmentation, its alternatives in order, and more.

    ``round_trip`` tells whether the ids decode to the text, and ``library_ids`` are those of the SentencePiece
    library. Null and empty texts have no ids, score 0 and no alternatives. Rows and other columns stay.
    """

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        lattice = piece_lattice(model_path)
        for texts in batches:
            for part in slices(texts, SLICE_CHARS):
                rows, words = [], lattice.words_of(part)
                for text, (ids, score, others), own in zip(part, lattice.encode(part, ways, words), lattice.encode_as_library(part, words)):
                    alternatives = [{"score": s, "changes": [dict(zip(("piece", "pieces", "ids"), c)) for c in changes]} for s, changes in others]
                    rows.append((ids, score, alternatives, own, lattice.decode(ids) == text))
                yield pd.DataFrame(rows, columns=["ids", "score", "alternatives", "library_ids", "round_trip"])
                del rows, words
            # Else these texts would stay until the next ones are read.
            del texts
        # The worker may wait for other jobs' tasks, which need the memory.
        lattice.keep(IDLE_WORDS)

    encode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return df.withColumn(into, F.pandas_udf(encode, ENCODING)(F.col(text)))


def decode_pieces(df: DataFrame, model_path: str, ids: str, into: str = "decoded") -> DataFrame:
    """Add the text that an array of ids stands for; null ids give an empty text."""

    def decode(rows: pd.Series) -> pd.Series:
        lattice = piece_lattice(model_path)
        return pd.Series([lattice.decode(r) if r is not None else "" for r in rows], dtype=object)

    decode.__annotations__ = {"rows": pd.Series, "return": pd.Series}
    return df.withColumn(into, F.pandas_udf(decode, "string")(F.col(ids)))


def piece_model(tokenizer_dir: str | None = None) -> str:
    """Path of the vocabulary, in ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, with the next best segmentations, and whether the ids decode to its text."""
    path = piece_model(tokenizer_dir)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_pieces(documents, path).select("doc_id", "encoding.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "score", "alternatives", "round_trip", "library_ids")
