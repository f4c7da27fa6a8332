"""Quality rules: plain counts, and perplexity bands under a corpus n-gram model.

The model is a modified Kneser-Ney model over four symbols. A symbol is a
UTF-8 byte folded into one of 64 classes, so there are at most 2**24 n-grams
however large the corpus is: Spark counts them over all documents, and the
finished model (at most about 200 MB, usually a few) can go to every worker.

Each text gets two figures from the model: its perplexity per byte, and the
bits that a word takes. Text without the short words that join sentences, such
as menus, is hard to predict byte by byte; signs stuck to words are easy to
predict but make every word dearer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.llm.scratch import Scratch
from cellflow.llm.words import SPACES, chunks, free_name, hash_words

ORDER = 4
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# How many interquartile ranges a language's bands reach beyond its quartiles.
BAND_WIDTH = 3.0
MIN_SPREAD = 0.02
SYMBOLS = "#*$%&|<>"
# More languages than this are joined by a shuffle; so many bands take about 10 MB.
MAX_BANDS = 100_000

_PAD = b"\n" * (ORDER - 1)


def _symbol_table() -> np.ndarray:
    """Letters alone, A-Z as a-z; white space, digits; other signs in 36 groups."""
    table = np.empty(256, np.uint32)
    for b in range(256):
        if b in SPACES:
            table[b] = 0
        elif chr(b).isdigit() and b < 128:
            table[b] = 1
        elif 97 <= (b | 32) <= 122 and b < 128:
            table[b] = 2 + (b | 32) - 97
        elif b < 128:
            table[b] = 28 + b % 18
        else:
            table[b] = 46 + b % 18
    return table


_SYMBOL = _symbol_table()


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte, packed in 24 bits, and the texts' bounds.

    Every text starts after white space, so no n-gram spans two texts.
    """
    encoded = [_PAD + t.encode() for t in texts]
    symbols = _SYMBOL[np.frombuffer(b"".join(encoded), np.uint8)]
    keys = symbols.copy()
    for k in range(1, ORDER):
        keys[k:] |= symbols[:-k] << np.uint32(6 * k)
    ends = np.cumsum([0, *map(len, encoded)])
    real = np.ones(len(keys), bool)
    for k in range(ORDER - 1):
        real[ends[:-1] + k] = False
    return keys[real], ends - np.arange(len(ends)) * (ORDER - 1)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(key, n) of every n-gram in the first column's texts, summed within each task first."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << 6 * ORDER, np.int64)
        for batch in batches:
            column = batch.iloc[:, 0].fillna("").tolist()
            for a, b in chunks(column):
                keys, n = np.unique(ngrams(column[a:b])[0], return_counts=True)
                total[keys] += n
        keys = np.flatnonzero(total)
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pd.DataFrame({"key": part.astype(np.int32), "n": total[part]})

    return (texts.mapInPandas(count, "key int, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities in sorted arrays, one pair per order."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        keys, counts = keys[order].astype(np.uint32), counts[order]
        levels = []
        for n in range(ORDER, 0, -1):
            levels.append((keys, counts))
            # Below the highest order, count the different symbols seen before each n-gram.
            keys, counts = np.unique(keys & np.uint32((1 << 6 * (n - 1)) - 1), return_counts=True)
        self.grams: list[tuple[np.ndarray, np.ndarray]] = []
        self.backoffs: list[tuple[np.ndarray, np.ndarray]] = []
        for n, (keys, counts) in enumerate(reversed(levels), 1):
            shorter = self._probability(keys & np.uint32((1 << 6 * (n - 1)) - 1), n - 1)
            contexts, at = np.unique(keys >> np.uint32(6), return_inverse=True)
            cut = self._discounts(counts)[np.minimum(counts, 3)]
            totals = np.bincount(at, counts)
            left = np.bincount(at, cut) / totals
            p = (counts - cut) / totals[at] + left[at] * shorter
            self.grams.append((keys, p))
            self.backoffs.append((contexts, left))
        # One more entry keeps the search simple when the corpus has no text.
        keys, p = self.grams[-1]
        self.longest = np.append(keys, np.uint32(1 << 31)), np.append(np.log2(p), 0.0)

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        n1, n2, n3, n4 = (float((counts == k).sum()) for k in (1, 2, 3, 4))
        if not (n1 and n2 and n3 and n4):
            return np.array([0, 0.5, 0.75, 0.9])
        y = n1 / (n1 + 2 * n2)
        found = [0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
        return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])

    @staticmethod
    def _find(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(table[0]):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
        return np.where(table[0][at] == keys, table[1][at], missing)

    def _probability(self, keys: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full(len(keys), 1 / 64)
        p = self._find(self.grams[n - 1], keys, np.nan)
        gone = np.flatnonzero(np.isnan(p))
        if len(gone):
            rest = keys[gone]
            p[gone] = (self._find(self.backoffs[n - 1], rest >> np.uint32(6), 1.0)
                       * self._probability(rest & np.uint32((1 << 6 * (n - 1)) - 1), n - 1))
        return p

    def log2(self, keys: np.ndarray) -> np.ndarray:
        """Log2 probability of each n-gram's last symbol after the others."""
        known, bits = self.longest
        at = np.searchsorted(known, keys)
        at[at == len(known)] = 0
        found = bits[at]
        gone = np.flatnonzero(known[at] != keys)
        if len(gone):
            found[gone] = np.log2(self._probability(keys[gone], ORDER))
        return found


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, perplexity double, word_bits double")
BANDED = ("perplexity", "word_bits")


def _measure(texts: list[str], model: KneserNey) -> pd.DataFrame:
    words = hash_words(texts, fold_case=False)
    windows, first = words.windows(3)
    owner = words.owner
    # A window counts as repeated only against its own text.
    _, at, n = np.unique(windows ^ (owner[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                         return_inverse=True, return_counts=True)
    twice = first[n[at] > 1]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[twice + k] = True
    keys, ends = ngrams(texts)
    bits = np.concatenate([[0.0], np.cumsum(model.log2(keys))])[ends]
    lines = [[x for x in t.split("\n") if x.strip("\t\x0b\x0c\r ")] for t in texts]
    bits = -np.diff(bits)
    with np.errstate(invalid="ignore", divide="ignore"):
        perplexity = np.exp2(bits / np.diff(ends))
        word_bits = np.where(words.counts > 0, bits / words.counts, np.nan)
    return pd.DataFrame({
        "n_words": words.counts,
        "word_chars": [len(t) - sum(map(t.count, SPACES.decode())) for t in texts],
        "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
        "n_dup_lines": [len(x) - len(set(x)) for x in lines],
        "n_repeat_words": np.bincount(owner[covered], minlength=len(texts)),
        "perplexity": perplexity,
        "word_bits": word_bits})


def measure(docs: DataFrame, column: str = "quality") -> DataFrame:
    """Add ``column``: each text's word and line counts, perplexity per byte and bits per word.

    The model is counted over all of ``docs``. Null and empty texts have no
    words, a null perplexity and null bits.
    """
    counts = count_ngrams(docs.select("text")).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(
        KneserNey(counts["key"].to_numpy(np.uint32), counts["n"].to_numpy(np.int64)))

    @F.pandas_udf(MEASURES)
    def quality(texts: pd.Series) -> pd.DataFrame:
        column = texts.fillna("").tolist()
        parts = [_measure(column[a:b], model.value) for a, b in chunks(column)]
        return pd.concat(parts or [_measure([], model.value)], ignore_index=True)

    return docs.withColumn(column, quality("text"))


def judge(docs: DataFrame, scratch: Scratch, column: str = "quality") -> DataFrame:
    """Add ``column`` (the measures, ``base_failed``, the language's bands, ``kept``) to each row.

    A document fails the plain rules with fewer than 50 words, or when more
    than half of its words lie in three-word runs that it repeats. The others
    are kept if the logarithms of both their perplexity and their bits per word
    lie within their language's bands: the quartiles over that language's
    documents that pass the plain rules, widened by three times the distance
    between them on either side. Unusual text falls above a band, monotonous
    text below. Documents without a language share their bands. Other columns and repeated rows stay; a
    column that already has the name is replaced.
    """
    def field(name: str) -> Column:
        return F.col(column)[name]

    failed = ((field("n_words") < MIN_WORDS)
              | (100 * field("n_repeat_words") > MAX_REPEAT_PERCENT * field("n_words")))
    language = F.coalesce(F.col("lang"), F.lit(""))
    measured = scratch.save(measure(docs, column).withColumn(
        column, F.col(column).withField("base_failed", failed)), "measured")
    quartiles = [F.percentile_approx(F.ln(field(m)), [0.25, 0.75], 1000).alias(m) for m in BANDED]
    bands = measured.where(~field("base_failed")).groupBy(language.alias("of")).agg(*quartiles)

    def band(m: str) -> Column:
        spread = BAND_WIDTH * F.greatest(F.col(m)[1] - F.col(m)[0], F.lit(MIN_SPREAD))
        return F.struct(F.exp(F.col(m)[0] - spread).alias("low"), F.exp(F.col(m)[1] + spread).alias("high")).alias(m)

    bands = scratch.save(bands.select("of", F.struct(*map(band, BANDED)).alias("band")), "bands")
    name = free_name(measured.columns, "band")
    bands = bands.select(F.col("of").alias(f"{name}_of"), F.col("band").alias(name))
    # With the bands on every worker, texts stay where they are.
    if bands.count() <= MAX_BANDS:
        bands = F.broadcast(bands)
    limits = {f"{m}_{side}": F.col(name)[m][side] for m in BANDED for side in ("low", "high")}
    inside = reduce(and_, (field(m).between(limits[f"{m}_low"], limits[f"{m}_high"]) for m in BANDED))
    kept = ~field("base_failed") & F.coalesce(inside, F.lit(False))
    judged = reduce(lambda c, item: c.withField(*item), [*limits.items(), ("kept", kept)], F.col(column))
    return (measured.join(bands, language == F.col(f"{name}_of"), "left")
            .withColumn(column, judged).select(*measured.columns))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns as they were."""
    column = free_name(docs.columns, "quality")
    return judge(docs, Scratch(docs.sparkSession), column).where(F.col(column)["kept"]).select(*docs.columns)


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document: its measures, whether it fails the plain rules, and whether it is kept."""
    judged = judge(docs.select("doc_id", "lang", "text"), Scratch(docs.sparkSession))
    return judged.select(
        "doc_id", *(f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "perplexity", "perplexity_low", "perplexity_high",
            "word_bits", "word_bits_low", "word_bits_high")))
