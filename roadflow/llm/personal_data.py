"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find what is written in the usual way. A character tagger trained on
labelled spans adds what they miss, such as numbers in other layouts.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.char_tagger import KINDS, CharTagger, symbols, tags
from roadflow.llm.samples import sampled_keys

# Windows overlap by half, so that each span of up to WINDOW / 2 characters lies whole in one.
WINDOW = 96
STRIDE = WINDOW // 2
# Documents, and windows in each, that the tagger is trained on at most.
TRAIN_DOCUMENTS = 20_000
TRAIN_WINDOWS = 4

SPANS = "array<struct<kind:string,start:int,end:int,pattern:boolean>>"

# Digits that a tagged span of each kind has at least; fewer are part of something else.
LEAST_DIGITS = {"email": 0, "ip": 4, "card": 12, "phone": 7}

# Every kind has one of these, so windows without them can't hold a span.
_SEED = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    """From each @ and its domain back to where the local part begins, so long words cost no retries."""
    out, end = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            end = domain.end()
            out.append(("email", start, end))
    return out


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans found by pattern: of each kind from the left without overlap, then by start and kind."""
    if not _SEED.search(text):
        return []
    found = _emails(text) if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _windows(text: str) -> list[int]:
    """Starts of the windows that can hold a span."""
    starts = {s for m in _SEED.finditer(text) for s in (m.start() // STRIDE * STRIDE - STRIDE, m.start() // STRIDE * STRIDE)}
    return sorted(s for s in starts if s >= 0)


def _plausible(text: str, kind: str, start: int, end: int) -> bool:
    """Whether a tagged span has enough digits (an address its @) and isn't cut out of a longer word."""
    value = text[start:end]
    cut = text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    return not cut and ("@" in value or kind != "email") and len(_NO_DIGIT.sub("", value)) >= LEAST_DIGITS[kind]


def tagged_spans(texts: list[str], tagger: CharTagger, at_once: int = 512) -> list[list[Span]]:
    """What the tagger finds in each text: of overlapping spans, those with the highest total score."""
    places = [(i, s) for i, text in enumerate(texts) for s in _windows(text)]
    found: list[list[tuple[int, int, float, str]]] = [[] for _ in texts]
    for k in range(0, len(places), at_once):
        part = places[k : k + at_once]
        best, gain = tagger.decode(np.stack([symbols(texts[i][s : s + WINDOW], WINDOW) for i, s in part]))
        for (i, s), y, g in zip(part, best, gain):
            size = min(WINDOW, len(texts[i]) - s)
            for start in np.flatnonzero(y[:size] % 2 == 1).tolist():
                inside = np.flatnonzero(y[start + 1 : size] != y[start] + 1)
                end = start + 1 + (int(inside[0]) if len(inside) else size - start - 1)
                whole = (start > 0 or s == 0) and (end < WINDOW or s + end == len(texts[i]))
                kind = KINDS[(y[start] - 1) // 2]
                if whole and _plausible(texts[i], kind, s + start, s + end):
                    found[i].append((s + end, s + start, float(g[start:end].sum()), kind))
    return [_best_without_overlap(sorted(set(spans))) for spans in found]


def _best_without_overlap(spans: list[tuple[int, int, float, str]]) -> list[Span]:
    """Weighted interval scheduling over the whole text."""
    ends = [s[0] for s in spans]
    best: list[tuple[float, int, int]] = [(0.0, -1, 0)]  # score, span taken, where to go on
    for i, (_, start, score, _) in enumerate(spans):
        before = bisect_right(ends, start, 0, i)
        taken = best[before][0] + score
        best.append((taken, i, before) if taken > best[i][0] else (best[i][0], -1, i))
    out, at = [], len(spans)
    while at:
        _, taken, at = best[at]
        if taken >= 0:
            out.append((spans[taken][3], spans[taken][1], spans[taken][0]))
    return out[::-1]


def _rewritten(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The same window with its phone and card numbers in another layout: no plus sign, other separators."""
    out, moved, at = "", [], 0
    for kind, start, end in spans:
        if start < at:
            continue
        value = text[start:end]
        if kind == "phone":
            value = value.lstrip("+").replace(" ", str(rng.choice([" ", ".", "-"])))
        elif kind == "card" and value.isdigit():
            value = str(rng.choice([" ", "-", "."])).join(value[i : i + 4] for i in range(0, len(value), 4))
        out += text[at:start]
        moved.append((kind, len(out), len(out) + len(value)))
        out, at = out + value, end
    out += text[at:]
    return out[:WINDOW], [s for s in moved if s[2] <= WINDOW]


def train_tagger(windows: list[tuple[str, list[Span]]], steps: int = 150) -> CharTagger | None:
    """A tagger from labelled windows of at most ``WINDOW`` characters; none if no window has a span.

    Half of the examples have their numbers rewritten in other layouts, so that the
    tagger learns what the numbers look like rather than the patterns that labelled them.
    """
    if not any(spans for _, spans in windows):
        return None
    rng = np.random.default_rng(11)
    examples = windows + [_rewritten(text, spans, rng) for text, spans in windows]
    x = np.stack([symbols(text, WINDOW) for text, _ in examples])
    y = np.stack([tags(spans, WINDOW) for _, spans in examples])
    return CharTagger().fit(x, y, steps=steps)


def _labelled(texts: pd.Series) -> pd.Series:
    """Windows of each text with the pattern spans that lie whole in them."""
    out = []
    for text in texts:
        text = text or ""
        spans, rows = pattern_spans(text), []
        for s in _windows(text)[:TRAIN_WINDOWS]:
            inside = [(k, a - s, b - s) for k, a, b in spans if s <= a and b <= s + WINDOW]
            if not any(a < s < b or a < s + WINDOW < b for _, a, b in spans):
                rows.append({"text": text[s : s + WINDOW], "spans": [dict(zip(("kind", "start", "end"), x)) for x in inside]})
        out.append(rows)
    return pd.Series(out)


def labelled_windows(df: DataFrame, key: str = "doc_id", text: str = "text", most: int = TRAIN_DOCUMENTS) -> list[tuple[str, list[Span]]]:
    """Training windows from at most ``most`` documents, labelled by the patterns.

    At most ``most * TRAIN_WINDOWS`` windows of ``WINDOW`` characters reach the driver, however
    large the table is.
    """
    schema = "array<struct<text:string,spans:array<struct<kind:string,start:int,end:int>>>>"
    windows = F.pandas_udf(_labelled, schema)(F.col(text))
    rows = df.join(F.broadcast(sampled_keys(df, key, most)), key, "left_semi").select(F.explode(windows).alias("w")).select("w.*")
    # In a fixed order, so that training gives the same weights on every run.
    return sorted((r.text, [(s.kind, s.start, s.end) for s in r.spans]) for r in rows.collect())


def find_personal_data(df: DataFrame, tagger: CharTagger | None, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the array ``into``: kind, start, end (code points, end exclusive) and whether a pattern found it.

    Pattern spans are all kept, also where two kinds overlap; the tagger's are added where
    they touch none of those. Null and empty texts have an empty array. Rows and other
    columns stay; a column already called ``into`` is replaced.
    """

    def find(texts: pd.Series) -> pd.Series:
        whole = [t or "" for t in texts]
        sure = [pattern_spans(t) for t in whole]
        more = tagged_spans(whole, tagger) if tagger else [[] for _ in whole]
        out = []
        for base, added in zip(sure, more):
            free = [s for s in added if not any(s[1] < b and a < s[2] for _, a, b in base)]
            rows = [(*s, True) for s in base] + [(*s, False) for s in free]
            rows.sort(key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
            out.append([dict(zip(("kind", "start", "end", "pattern"), r)) for r in rows])
        return pd.Series(out)

    find.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return df.withColumn(into, F.pandas_udf(find, SPANS)(F.col(text)))


def masked(text: str, spans: str = "spans") -> Column:
    """The text with each span replaced by its kind, such as ``<email>``; overlapping spans become one."""

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), done.at + 1, s.start - done.at)
        fresh = s.start >= done.at
        return F.struct(
            F.when(fresh, F.concat(done.out, gap, F.lit("<"), s.kind, F.lit(">"))).otherwise(done.out).alias("out"),
            F.greatest(done.at, s.end).alias("at"),
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    rest = F.aggregate(F.col(spans), start, step, lambda done: F.concat(done.out, F.substring(F.col(text), done.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(F.col(text))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the pattern spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    tagger = train_tagger(labelled_windows(documents))
    found = find_personal_data(documents, tagger).select("doc_id", "spans")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    base = F.filter("spans", lambda s: s.pattern)

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind))

    return found.select(
        "doc_id",
        *(counted(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
