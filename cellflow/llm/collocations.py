"""Phrases whose words occur together more often than apart, counted exactly over a whole corpus.

Phrases are counted in passes of growing length. A phrase can only be frequent
if the shorter ones inside it are, so each pass skips all others. What is
frequent is kept as one bit per hash in a map of fixed size: a clash lets a rare
phrase through, which the final counts remove, and never loses a frequent one.

A task counts in a HAT-trie. Words lead through a shallow trie to hash
containers, and a container that grows too large bursts into one per next word.
When the trie holds too much, its largest subtrees leave it as sorted runs.
Runs are written to the shared folder and merged by ranges of phrases, so that
neither a common word nor a common pair ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.scratch import Scratch
from cellflow.llm.words import _VALUE, chunks, hash_runs, mix

LONGEST = 4
MIN_COUNT = 30
COVERED_PERCENT = 80
TOP = 2000
SCALE = 2_000_000
MAP_BITS = 27

FAN_OUT = 64
CONTAINER_PHRASES = 1 << 13
TRIE_PHRASES = 1 << 19

_U = np.uint64
_WORD, _BLANK, _CUT = 0, 1, 2
_CLASS = np.zeros(256, np.uint8)
_CLASS[list(b" \t")] = _BLANK
_CLASS[list(b".,;:!?\n\x0b\x0c\r")] = _CUT


class Tokens:
    """Words of texts, A-Z as a-z; ``piece`` tells which ones no sign or line break parts."""

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([*texts, b""]).lower()
        values = np.frombuffer(self.data, np.uint8)
        kind = _CLASS[values]
        inside = np.concatenate([[False], kind == _WORD, [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == _CUT)[self.starts] if len(self.starts) else self.starts
        codes = _VALUE[values]
        codes[kind != _WORD] = 0
        self.hashes = hash_runs(codes, self.starts) if len(self.starts) else np.empty(0, _U)

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of ``length`` words inside one piece, and its first word's index."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.empty(0, _U), np.empty(0, np.int64)
        first = np.flatnonzero(self.piece[:n] == self.piece[length - 1:])
        return join_hashes([self.hashes[first + k] for k in range(length)]), first

    def text(self, first: np.ndarray, length: int) -> list[bytes]:
        """The phrases of ``length`` words from each index in ``first``, joined by single spaces."""
        found = [self.data[a:b] for a, b in zip(self.starts[first].tolist(), self.ends[first + length - 1].tolist())]
        if length > 1 and (b"  " in self.data or b"\t" in self.data):
            return [b" ".join(p.split()) for p in found]
        return found


def join_hashes(words: list[np.ndarray]) -> np.ndarray:
    """The hash of phrases from those of their words."""
    joined = words[0]
    for word in words[1:]:
        joined = mix(joined * _U(0x9E3779B97F4A7C15) + word)
    return joined


class Trie:
    """Counts phrases; each level deals them by the hash of one more word."""

    def __init__(self, level: int = 0):
        self.level, self.table, self.children = level, {}, None

    def add(self, phrases: np.ndarray, words: np.ndarray, counts: np.ndarray) -> int:
        """Count different phrases, given the hashes of their words; returns how many are new."""
        if self.children is None:
            table, before = self.table, len(self.table)
            for phrase, n in zip(phrases.tolist(), counts.tolist()):
                table[phrase] = table.get(phrase, 0) + n
            new = len(table) - before
            if len(table) > CONTAINER_PHRASES and self.level < words.shape[1]:
                self._burst()
            return new
        route = (words[:, self.level] % _U(FAN_OUT)).astype(np.int64)
        order = np.argsort(route, kind="stable")
        cuts = np.searchsorted(route[order], np.arange(FAN_OUT + 1))
        return sum(child.add(phrases[part], words[part], counts[part])
                   for child, a, b in zip(self.children, cuts[:-1], cuts[1:])
                   if a < b for part in [order[a:b]])

    def _burst(self) -> None:
        phrases, counts = np.array(list(self.table), object), np.fromiter(self.table.values(), np.int64)
        words = Tokens(phrases.tolist()).hashes.reshape(len(phrases), -1)
        self.table, self.children = {}, [Trie(self.level + 1) for _ in range(FAN_OUT)]
        self.add(phrases, words, counts)

    def __len__(self) -> int:
        return len(self.table) if self.children is None else sum(map(len, self.children))

    def take(self) -> dict[bytes, int]:
        """Everything in this subtree, which is empty afterwards."""
        found = self.table
        for child in self.children or []:
            found |= child.take()
        self.table, self.children = {}, None
        return found


RUN_SCHEMA = "lang string, phrase string, n long"


def _run(lang: str, counts: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Sorted phrases with their counts."""
    phrases = sorted(counts)
    for a in range(0, len(phrases), 1 << 16):
        part = phrases[a:a + (1 << 16)]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(part)), pa.array(part, pa.binary()).cast(pa.string()),
            pa.array([counts[p] for p in part], pa.int64())], ["lang", "phrase", "n"])


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> _U(64 - MAP_BITS)
    return (bits[at >> _U(3)] >> (at & _U(7)).astype(np.uint8) & 1).astype(bool)


def _counter(length: int, frequent):
    """Counts phrases of one length whose words, or pairs of words from three on, are all frequent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, Trie] = {}
        held, total = 0, {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                trie = tries.setdefault(lang, Trie())
                for a, b in chunks(own):
                    tokens = Tokens([t.encode() for t in own[a:b]])
                    hashes, first = tokens.phrases(length)
                    if length == 1:
                        total[lang] = total.get(lang, 0) + len(first)
                    else:
                        inner = min(length - 1, 2)
                        shorter, at = tokens.phrases(inner)
                        good = np.zeros(len(tokens.hashes), bool)
                        good[at] = _has(frequent.value, shorter)
                        keep = good[first]
                        for k in range(1, length - inner + 1):
                            keep &= good[first + k]
                        hashes, first = hashes[keep], first[keep]
                    _, one, n = np.unique(hashes, return_index=True, return_counts=True)
                    one = first[one]
                    phrases = np.empty(len(one), object)
                    phrases[:] = tokens.text(one, length)
                    words = np.stack([tokens.hashes[one + k] for k in range(length)], 1)
                    held += trie.add(phrases, words, n)
                    while held > TRIE_PHRASES:
                        name, subtree = max(((name, part) for name, tree in tries.items()
                                             for part in (tree.children or [tree])), key=lambda x: len(x[1]))
                        run = subtree.take()
                        held -= len(run)
                        yield from _run(name, run)
        for lang, trie in tries.items():
            for subtree in list(trie.children or [trie]):
                yield from _run(lang, subtree.take())
        if total:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(total)), pa.array([""] * len(total)), pa.array(list(total.values()), pa.int64())],
                ["lang", "phrase", "n"])

    return count


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where phrases of equal length have their bit in the map."""
    for batch in batches:
        if len(batch):
            words = Tokens([p.encode() for p in batch["phrase"].to_pylist()]).hashes.reshape(len(batch), -1)
            places = join_hashes(list(words.T)) >> _U(64 - MAP_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int64))], ["bit"])


def _bit_map(counts: DataFrame):
    """The frequent phrases' bits as one array of 2**MAP_BITS bits on every worker, whatever the corpus."""
    # Spark numbers bits, and the buckets of 32768 that hold them, from 1.
    bit = F.col("bit") + 1
    rows = (counts.where("phrase <> ''").select("phrase").mapInArrow(_places, "bit long").groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toPandas())
    bits = np.zeros((1 << MAP_BITS) // 8, np.uint8)
    for bucket, part in zip(rows["bucket"], rows["bits"]):
        bits[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bytes(part), np.uint8)
    return counts.sparkSession.sparkContext.broadcast(bits)


def count_phrases(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, length, n): all phrases of up to ``longest`` words found ``min_count`` times or more.

    The empty phrase of length 0 counts all words of its language.
    """
    scratch, frequent, parts = Scratch(docs.sparkSession), None, []
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"),
                        F.coalesce("lang", F.lit("und")).alias("lang"))
    for length in range(1, longest + 1):
        runs = scratch.save(texts.mapInArrow(_counter(length, frequent), RUN_SCHEMA), f"runs-{length}")
        merged = (runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase")
                  .agg(F.sum("n").alias("n"))
                  .where((F.col("n") >= min_count) | (F.col("phrase") == "")))
        counts = scratch.save(merged, f"counts-{length}")
        scratch.drop(f"runs-{length}")
        if length < min(longest, 3):
            frequent = _bit_map(counts)
        parts.append(counts.select("lang", "phrase", F.when(F.col("phrase") == "", 0).otherwise(length)
                                   .alias("length"), "n"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def mine_phrases(docs: DataFrame, top: int = TOP, longest: int = LONGEST, min_count: int = MIN_COUNT,
                 covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """The best phrases of two words or more in each language.

    A phrase found a times is cut in two, whose parts are found l and r times;
    its score is floor(2000000 a / (l + r)) at the cut that gives the least
    (ties: the earliest). Phrases that lie inside a longer one at least
    ``covered_percent`` of 100 times are left out, whether the longer one is
    returned or not. Returns ``lang, rank, phrase, a, l, r, n, score``, where n
    counts the language's words; ties go to the more frequent phrase, then to
    the one first in byte order. Words are runs without blanks, and signs and
    line breaks end a phrase. Null texts have no words, a null language is
    called ``und``, repeated rows count each time, and only the columns
    ``text`` and ``lang`` are read. An empty table has no phrases.
    """
    counts = count_phrases(docs, longest, min_count)
    parts = counts.where("length > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
    phrases = counts.where("length > 1")
    words = F.split("phrase", " ", -1)
    cuts = phrases.select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("w"),
                          F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("left"),
                       F.expr("array_join(slice(w, k + 1, length), ' ')").alias("right"))
    scored = (cuts.join(parts.withColumnsRenamed({"part": "left", "found": "l"}), ["lang", "left"])
              .join(parts.withColumnsRenamed({"part": "right", "found": "r"}), ["lang", "right"])
              .withColumn("score", F.expr(f"cast(a as decimal(20, 0)) * {SCALE} div (l + r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")))
    inner = F.expr("""flatten(transform(sequence(2, length - 1), size ->
        transform(sequence(1, length - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))""")
    covers = (counts.where("length > 2").select("lang", "n", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(f"longer is null or 100 * longer < {covered_percent} * cut.a"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    totals = counts.where("length = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l",
                                         "cut.r", "n", F.col("cut.score").cast("long").alias("score")))
