"""Token counts of whole texts under a byte-level BPE vocabulary, by finite-state transducers.

Two machines are compiled from the tokenizer's file:

* The *splitter* reads character classes and marks where the tokenizer's pre-tokens
  begin. It has eleven states, so a long text is cut into chunks that are read at the
  same time from every state; the chunks' state maps compose by a parallel prefix scan,
  which gives the state each chunk really starts in.
* The *counter* reads the bytes of a pre-token. Each transition carries by how much the
  number of BPE tokens changes, so a pre-token's count is the sum along its path. Its
  states are built when a text first needs them. It returns to its start state at every
  pre-token, which is why only the splitter's states have to be carried between chunks.

The counter is exact: a token sequence is what BPE gives if each neighbouring pair is, and
the last token of each prefix is unique, so a state needs only the last tokens at the
positions where a longer token may still begin.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from roadflow.llm.words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
CHUNK_CHARS = 256
# The counter forgets its states beyond this number, and builds them anew as texts need them.
MOST_STATES = 300_000

END, SPACE, OTHER_SPACE, NUMBER, OTHER, APOSTROPHE, LETTER, ONE_LETTER, BEFORE_E, ELL, E = range(11)
FRESH, LETTERS, NUMBERS, OTHERS, QUOTE, QUOTE_RV, QUOTE_L, BLANK, WHITE, BLANKS, WHITES = range(11)
HERE, ONE_BACK = 1, 2


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks by class and state: a pre-token begins at this character, or at the one before."""
    letters = {LETTER, ONE_LETTER, BEFORE_E, ELL, E}
    run = {c: LETTERS for c in letters} | {NUMBER: NUMBERS, OTHER: OTHERS, APOSTROPHE: OTHERS}
    start = run | {APOSTROPHE: QUOTE, SPACE: BLANK, OTHER_SPACE: WHITE, END: FRESH}
    more_space = {SPACE: BLANKS, OTHER_SPACE: WHITES}

    def step(state: int, c: int) -> tuple[int, int]:
        if state in (LETTERS, NUMBERS, OTHERS) and run.get(c) == state:
            return state, 0
        if state == QUOTE:  # 's 't 'm 'd end at once; 're 've 'll need one more letter
            known = {ONE_LETTER: FRESH, BEFORE_E: QUOTE_RV, ELL: QUOTE_L, OTHER: OTHERS, APOSTROPHE: OTHERS}
            if c in known:
                return known[c], 0
        if state in (QUOTE_RV, QUOTE_L):
            if c == (E if state == QUOTE_RV else ELL):
                return FRESH, 0
            after, marks = step(LETTERS, c)
            return after, marks | ONE_BACK
        if state in (BLANK, WHITE, BLANKS, WHITES):
            if c in more_space:
                return more_space[c], 0
            if c != END:  # the last white space goes with what follows if it is a blank, else alone
                back = ONE_BACK if state in (BLANKS, WHITES) else 0
                return (run[c], back) if state in (BLANK, BLANKS) else (start[c], back | HERE)
        return start[c], HERE

    table = np.zeros((2, 11, 16), np.uint8)
    for c in range(11):
        for state in range(11):
            table[:, c, state] = step(state, c)
    return table[0].ravel(), table[1].ravel()


def _joins(codes: np.ndarray, before: str) -> np.ndarray:
    """Which code points the tokenizer library keeps in one pre-token with the character ``before``."""
    text = "".join(f"{before}{chr(c)}\n" for c in codes.tolist())
    pretokens = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    joined = np.zeros(len(codes), bool)
    joined[[start // 3 for _, (start, end) in pretokens if start % 3 == 0 and end - start > 1]] = True
    return joined


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point, by its Unicode category.

    The tokenizer library may know newer characters than Python, so it is asked about those that Python calls
    unassigned. Planes 4 to 13 have none.
    """
    first = {"L": LETTER, "N": NUMBER}
    categories = [unicodedata.category(chr(c)) for c in range(0x110000)]
    table = np.array([first.get(category[0], OTHER) for category in categories], np.uint8)
    unassigned = np.flatnonzero(np.array(categories) == "Cn")
    unassigned = unassigned[(unassigned < 0x40000) | (unassigned >= 0xE0000)]
    for codes in np.array_split(unassigned, 32):
        for before, kind in (("a", LETTER), ("1", NUMBER)):
            table[codes[_joins(codes, before)]] = kind
    table[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = OTHER_SPACE
    for chars, kind in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", ONE_LETTER), ("rv", BEFORE_E), ("l", ELL), ("e", E)):
        table[[ord(c) for c in chars]] = kind
    return table


def pretoken_starts(classes: np.ndarray, chunk: int = CHUNK_CHARS) -> np.ndarray:
    """Whether a pre-token begins at each character, from the characters' classes."""
    after, marks = _splitter()
    n = len(classes)
    rows = -(-(n + 1) // chunk)
    padded = np.full(rows * chunk, END, np.intp)
    padded[:n] = classes
    columns = np.ascontiguousarray(padded.reshape(rows, chunk).T) * 16
    maps = np.tile(np.arange(11, dtype=np.uint8), (rows, 1))
    for column in columns:
        maps = after[column[:, None] + maps]
    step = 1
    while step < rows:  # composes the maps of 1, 2, 4, ... chunks
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), axis=1)
        step *= 2
    state = np.concatenate(([FRESH], maps[:-1, FRESH])).astype(np.uint8)
    out = np.empty((chunk, rows), np.uint8)
    for i, column in enumerate(columns):
        at = column + state
        out[i], state = marks[at], after[at]
    flat = out.T.ravel()
    begins = (flat & HERE) > 0
    begins[:-1] |= (flat[1:] & ONE_BACK) > 0
    return begins[:n]


class TokenCounter:
    """The compiled counter of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Byte-level vocabularies write each byte as one printable character.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}

        def as_bytes(token: str) -> bytes:
            return bytes(byte_of[c] for c in token)

        self.specials = [t["content"] for t in spec["added_tokens"]]
        special = set(self.specials)
        self.tokens = {as_bytes(t) for t in spec["model"]["vocab"] if t not in special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.prefixes = {t[:i] for t in self.tokens for i in range(len(t))}
        self.agreed: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.keys = [(b"", ((b"", 0),))]
        self.ids = {self.keys[0]: 0}
        self.columns = np.full(256, -1, np.intp)
        self.used = 0
        self.after = np.full((1024, 64), -1, np.int32)
        self.change = np.zeros((1024, 64), np.int8)

    def merged(self, text: bytes) -> list[bytes]:
        """The BPE tokens of a short text, by applying merges in order of rank."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 30), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 30:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _agree(self, before: bytes, token: bytes) -> bool:
        pair = (before, token)
        if pair not in self.agreed:
            self.agreed[pair] = self.merged(before + token) == [t for t in pair if t]
        return self.agreed[pair]

    def _build(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: next state, and change of the token count."""
        suffix, last = self.keys[state]
        suffix += bytes([byte])
        for begin in range(len(suffix)):
            token = suffix[begin:]
            if token in self.tokens and self._agree(last[begin][0], token):
                break
        change = last[begin][1] + 1
        last = (*last, (token, change))
        keep = next(i for i in range(len(suffix) + 1) if suffix[i:] in self.prefixes)
        key = (suffix[keep:], tuple((t, n - change) for t, n in last[keep:]))
        if key not in self.ids:
            self.ids[key] = len(self.keys)
            self.keys.append(key)
        return self.ids[key], change

    def _fill(self, states: np.ndarray, data: np.ndarray) -> None:
        for pair in np.unique(states.astype(np.int64) * 256 + data).tolist():
            state, byte = divmod(pair, 256)
            if self.columns[byte] < 0:
                self.columns[byte], self.used = self.used, self.used + 1
                if self.used > self.after.shape[1]:
                    self.after = np.pad(self.after, ((0, 0), (0, 64)), constant_values=-1)
                    self.change = np.pad(self.change, ((0, 0), (0, 64)))
            column = self.columns[byte]
            self.after[state, column], self.change[state, column] = self._build(state, byte)
            if len(self.keys) >= len(self.after):
                grow = ((0, len(self.after) // 2), (0, 0))
                self.after = np.pad(self.after, grow, constant_values=-1)
                self.change = np.pad(self.change, grow)

    def pretoken_counts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each pre-token: all of them take their next byte at the same time."""
        if len(self.keys) > MOST_STATES:
            self._forget()
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), side="right")
        state = np.zeros(len(sizes), np.int32)
        count = np.zeros(len(sizes), np.int32)
        for i, n in enumerate(active.tolist()):
            byte, at = data[starts[:n] + i], state[:n]
            column = self.columns[byte]
            after = np.where(column < 0, -1, self.after[at, column])
            missing = after < 0
            if missing.any():
                self._fill(at[missing], byte[missing])
                column = self.columns[byte]
                after = self.after[at, column]
            count[:n] += self.change[at, column]
            state[:n] = after
        out = np.empty_like(count)
        out[order] = count
        return out

    def counts(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. A special token's own string counts as one token."""
        parts, owners = [], []
        extra = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            pieces = [text]
            for special in self.specials:
                pieces = [p for piece in pieces for p in piece.split(special)] if special in text else pieces
            extra[i] = len(pieces) - 1
            parts += pieces
            owners += [i] * len(pieces)
        joined = "\n".join(parts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        data = np.frombuffer(joined.encode("utf-8", "replace"), np.uint8)
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        classes = _classes()[points]
        classes[ends] = END
        begins = np.flatnonzero(pretoken_starts(classes))
        firsts = np.flatnonzero((data & 0xC0) != 0x80)[begins]
        sizes = np.diff(firsts, append=len(data))
        real = classes[begins] != END
        owner = np.array(owners)[np.searchsorted(ends, begins[real])]
        found = self.pretoken_counts(data, firsts[real], sizes[real])
        return extra + np.bincount(owner, found, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, kept while the Python worker lives."""
    return TokenCounter(path)


def with_token_counts(df: DataFrame, tokenizer_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    Null and empty texts have none. All other columns and all rows stay as they are;
    a column already called ``into`` is replaced. The file must lie at the same path on
    every executor.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = token_counter(tokenizer_path)
        parts = [counter.counts(part) for part in slices(texts)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0, np.int64))

    return df.withColumn(into, count(F.col(text)))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_token_counts(documents, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
