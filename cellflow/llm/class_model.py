"""Brown class-based bigram language model, trained and applied on Spark.

The most frequent training words are put into classes by the exchange
algorithm. A text's probability is the product, over its words, of the
transition from the last word's class to this word's class and of the word's
emission from its class.

Every training word has a class and is context for the next word, while every
broadcast stays bounded: the CORE most frequent words are clustered by
exchanging them between classes over their bigram counts (at most CORE ** 2 of
them); all others then join the class that fits their neighbours' classes best.
Beyond the HEAD most frequent words, a class's rare words are a class of their
own, and their classes and counts are joined to the texts by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.scratch import Scratch
from cellflow.llm.words import chunks, hash_words

CORE, HEAD = 1 << 11, 1 << 16
CLASSES = 48
SWEEPS = 8
# Rare words of class k are in class CLASSES + k. NEW words don't occur in training and are no context.
# The end of a text has a class too, and also comes before its first word.
NEW, END = 2 * CLASSES, 2 * CLASSES + 1
# Hash that stands for the end of a text among the words.
END_WORD = 0
DISCOUNT = 0.5


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].fillna("").tolist()
        for a, b in chunks(texts):
            words, n = np.unique(hash_words(texts[a:b]).hashes.view(np.int64), return_counts=True)
            yield pd.DataFrame({"word": np.append(words, END_WORD), "n": np.append(n, b - a)})


def _encoder(head: np.ndarray, order: np.ndarray):
    """Texts as ranks of head words, with HEAD for each rare word, whose hashes follow apart."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in chunks(texts):
                words = hash_words(texts[a:b])
                hashes = words.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(head, hashes), len(head) - 1)
                known = head[at] == hashes
                ids = np.where(known, order[at], HEAD).astype(np.int32)
                rare_at = np.concatenate([[0], np.cumsum(~known)])[words.bounds]
                rare = hashes[~known]
                part = batch[["doc_id", "held_out"]].iloc[a:b].reset_index(drop=True)
                part["ids"] = [ids[x:y] for x, y in zip(words.bounds[:-1], words.bounds[1:])]
                part["rare"] = [rare[x:y] for x, y in zip(rare_at[:-1], rare_at[1:])]
                yield part
    return encode


def _joined(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All lists behind each other, each closed by the mark -1, and where each begins."""
    mark = np.array([-1], np.int32)
    flat = np.concatenate([x for ids in lists for x in (ids, mark)]) if len(lists) else mark[:0]
    return flat, np.cumsum([0, *(len(ids) + 1 for ids in lists)])


def _count_pairs(texts: DataFrame, key_of, size: int, column: str = "ids") -> np.ndarray:
    """How often each key in range(size) occurs in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(key_of(_joined(batch[column])[0]), minlength=size)
        keys = np.flatnonzero(total)
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pd.DataFrame({"key": part.astype(np.int32), "n": total[part]})

    summed = (texts.select(column).mapInPandas(count, "key int, n long")
              .groupBy("key").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size)
    for batch in summed.to_batches():
        counts[batch["key"].to_numpy()] = batch["n"].to_numpy()
    return counts


def _core_pairs(ids: np.ndarray) -> np.ndarray:
    left, right = ids[:-1], ids[1:]
    both = (left >= 0) & (right >= 0) & (left < CORE) & (right < CORE)
    return left[both].astype(np.int64) * CORE + right[both]


def exchange(pairs: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word, from the words' bigram counts, by the exchange algorithm.

    Words start in turn in different classes. In each sweep every word moves
    to the class that gives the bigrams of classes the highest likelihood,
    given all other words' classes, until no word moves.
    """
    words = len(pairs)
    of = np.arange(words) % classes
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member

    def h(x):
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            out, into, own, old = after[w].copy(), before[w].copy(), pairs[w, w], of[w]
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            # Gain of adding the word to each class k: row k takes out, column k takes into.
            rows, columns = table.sum(1), table.sum(0)
            corner = np.diag(table)
            gain = (h(table + out) - h(table)).sum(1) + (h(table.T + into) - h(table.T)).sum(1)
            gain -= h(corner + out) + h(corner + into) - 2 * h(corner)
            gain += h(corner + out + into + own) - h(corner)
            gain -= h(rows + out.sum() + own) - h(rows) + h(columns + into.sum() + own) - h(columns)
            new = int(np.argmax(gain))
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            if new != old:
                moved += 1
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
        if not moved:
            break
    return of


def _rare_places(classes: np.ndarray):
    """A row for each rare word of a text, whose ``place`` orders them and has the classes next to it, NEW for rare ones."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, starts = _joined(batch["ids"])
            at = np.flatnonzero(ids == HEAD)
            if len(at):
                text = np.searchsorted(starts, at, "right") - 1
                around = classes[ids]
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy()[text], "held_out": batch["held_out"].to_numpy()[text],
                    "word": np.concatenate(batch["rare"].to_list()),
                    "place": at << 21 | around[at - 1] << 14 | around[at + 1] << 7})
    return find


def _fit_rare(follows: np.ndarray, leads: np.ndarray):
    """Count and class of each word, from its places in order of words."""
    none = np.zeros((END + 1 - CLASSES, CLASSES))
    before, after = np.vstack([follows, none]), np.vstack([leads.T, none])

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last word of a batch may go on in the next one.
        word, n, fits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, CLASSES))
        for batch in batches:
            if not len(batch):
                continue
            place = batch["place"].to_numpy()
            words = np.concatenate([word, batch["word"].to_numpy()])
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            n = np.add.reduceat(np.append(n, np.ones(len(place), np.int64)), first)
            fits = np.add.reduceat(np.vstack([fits, before[place >> 14 & 127] + after[place >> 7 & 127]]), first)
            word = words[first]
            yield pd.DataFrame({"word": word[:-1], "n": n[:-1], "class": CLASSES + np.argmax(fits[:-1], 1)})
            word, n, fits = word[-1:], n[-1:], fits[-1:]
        yield pd.DataFrame({"word": word, "n": n, "class": CLASSES + np.argmax(fits, 1)})
    return fit


def contexts(classes: np.ndarray) -> np.ndarray:
    """Class of the last word before each that isn't new."""
    at = np.where(classes == NEW, 0, np.arange(1, len(classes) + 1))
    last = np.concatenate([[0], np.maximum.accumulate(at)[:-1]]) if len(at) else at
    return np.concatenate([[END], classes])[last]


def _moves(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A key for each move between neighbours outside rare words, and where it leads."""
    previous = np.concatenate([[END], classes[:-1]])
    at = np.flatnonzero((previous != NEW) & (classes != NEW))
    return previous[at] * (END + 1) + classes[at], at


def _rare_moves(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for all moves to or from rare words, whose classes stand in the last bits of their places."""
    at = np.flatnonzero(places >= 0)
    before, own, after = (places[at] >> bits & 127 for bits in (14, 0, 7))
    # Each run of rare words, between the words around it.
    row = np.stack([before, own, after], 1)
    there = np.stack([before != NEW, np.ones(len(at), bool), after != NEW], 1)
    leads = np.broadcast_to([False, True, True], there.shape)[there]
    classes = row[there]
    return (contexts(classes) * (END + 1) + classes)[leads], np.repeat(at, there[:, 1:].sum(1))


@dataclass
class ClassModel:
    """Log10 probabilities by move between classes and by head word."""

    transitions: np.ndarray
    emissions: np.ndarray
    unigrams: np.ndarray
    classes: np.ndarray

    def _sums(self, moves: tuple[np.ndarray, np.ndarray], size: int) -> np.ndarray:
        keys, at = moves
        return np.bincount(at, self.transitions.ravel()[keys], size)

    def score(self, lists: pd.Series) -> pd.DataFrame:
        """Log10 probability of each text and its unigram score, without what rare words add to them."""
        ids, starts = _joined(lists)
        sums = np.zeros((len(lists), 2))
        if len(lists):
            model = self._sums(_moves(self.classes[ids]), len(ids)) + self.emissions[ids]
            sums[:, 0] = np.add.reduceat(model, starts[:-1])
            sums[:, 1] = np.add.reduceat(self.unigrams[ids], starts[:-1])
        return pd.DataFrame({"model": sums[:, 0], "base": sums[:, 1]})

    def score_rare(self, lists: pd.Series) -> pd.Series:
        """Log10 probability of the moves to and from each text's rare words."""
        places, starts = _joined(lists)
        if not len(lists):
            return pd.Series(dtype=float)
        return pd.Series(np.add.reduceat(self._sums(_rare_moves(places), len(places)), starts[:-1]))


def _fit(coded: DataFrame, head: np.ndarray, total: int, distinct: int, scratch: Scratch) -> tuple[ClassModel, DataFrame]:
    """The model, and for each text with rare words their places and what their counts add to its scores.

    ``head``: training counts of the head words by rank; the end of a text is apart, as the last.
    """
    training = coded.where("not held_out")
    pairs = _count_pairs(training, _core_pairs, CORE * CORE)
    core = exchange(pairs.reshape(CORE, CORE), CLASSES)

    def neighbours(ids: np.ndarray) -> np.ndarray:
        """A key for each head word next to a core word: the word, that one's class, the side."""
        left, right = ids[:-1], ids[1:]
        a = (left >= 0) & (left < CORE) & (right >= CORE) & (right < HEAD)
        b = (right >= 0) & (right < CORE) & (left >= CORE) & (left < HEAD)
        return np.concatenate([right[a].astype(np.int64) * 2 * CLASSES + core[left[a]],
                               left[b].astype(np.int64) * 2 * CLASSES + CLASSES + core[right[b]]])

    seen = _count_pairs(training, neighbours, HEAD * 2 * CLASSES)
    member = np.eye(CLASSES)[core]
    table = member.T @ pairs.reshape(CORE, CORE) @ member + 0.1
    follows = np.log(table / table.sum(0))
    leads = np.log(table / table.sum(1, keepdims=True))
    fit = seen.reshape(HEAD, 2 * CLASSES) @ np.vstack([follows, leads.T])
    del pairs, seen
    # Ranks from -1: the end of a text is last, rare words before it.
    classes = np.concatenate([core, np.argmax(fit, 1)[CORE:], [NEW, END]])

    places = coded.select("row", "held_out", "ids", "rare").mapInPandas(
        _rare_places(classes), "row long, held_out boolean, word long, place long")
    words = scratch.save(places.where("not held_out").select("word", (F.col("place") % (1 << 21)).alias("place"))
                         .repartition("word").sortWithinPartitions("word")
                         .mapInPandas(_fit_rare(follows, leads), "word long, n long, class int"), "rare_words")
    rare = scratch.save(
        places.join(words, "word", "left").groupBy("row", "held_out").agg(
            F.sort_array(F.collect_list(F.col("place") + F.coalesce("class", F.lit(NEW)))).alias("places"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + DISCOUNT)).alias("rare"), F.count("n").alias("rare_known")),
        "rare_places")

    moves = _count_pairs(training, lambda ids: _moves(classes[ids])[0], (END + 1) ** 2)
    moves += _count_pairs(rare.where("not held_out"), lambda x: _rare_moves(x)[0], (END + 1) ** 2, "places")
    moves = moves.reshape(END + 1, END + 1)
    alone = (moves.sum(0) + DISCOUNT) / (moves.sum() + DISCOUNT * (END + 1))
    transitions = (moves + 5 * alone) / (moves.sum(1, keepdims=True) + 5)
    # Each class of rare words keeps a part for new ones.
    rare_totals = np.full(CLASSES, DISCOUNT)
    for r in words.groupBy("class").agg((F.sum("n") + DISCOUNT * F.count("*")).alias("n")).collect():
        rare_totals[r["class"] - CLASSES] += r["n"]
    transitions[:, CLASSES:NEW] /= rare_totals
    transitions[:, NEW] = transitions[:, CLASSES:NEW].sum(1)

    texts = moves[:, END].sum()
    counts = np.zeros(HEAD)
    counts[:len(head)] = head
    in_class = np.bincount(classes[:HEAD], counts, CLASSES)
    emissions = np.log10(np.maximum(counts, 1) / np.maximum(in_class, 1)[classes[:HEAD]])
    base = total + DISCOUNT * (distinct + 1)
    return ClassModel(
        np.log10(transitions), np.concatenate([emissions, [0.0, 0.0]]),
        np.concatenate([np.log10((counts + DISCOUNT) / base), [-np.log10(base)],
                        [np.log10((texts + DISCOUNT) / base)]]), classes), rare


def class_model_scores(docs: DataFrame) -> DataFrame:
    """Score every whole text by a class model of the texts that aren't held out.

    Held out is a text whose doc_id, as text, has a CRC-32 of 1 modulo 5; a
    null doc_id never is. Words count with A-Z as a-z, and each text ends in
    one more token; a null or empty text is only that. Returns one row per
    input row: ``doc_id, held_out, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 under add-a-half
    unigram counts) and ``score`` (log10 under the class model).
    """
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    counts = scratch.save(texts.where("not held_out").select("text")
                          .mapInPandas(_count_words, "word long, n long")
                          .groupBy("word").agg(F.sum("n").alias("n")), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = (counts.where(F.col("word") != END_WORD).orderBy(F.desc("n"), "word").limit(HEAD).toPandas())
    by_hash = np.argsort(top["word"].to_numpy(np.int64))
    known = np.append(top["word"].to_numpy(np.int64)[by_hash], np.iinfo(np.int64).max)
    coded = scratch.save(
        texts.mapInPandas(_encoder(known, np.append(by_hash, HEAD)),
                          "doc_id long, held_out boolean, ids array<int>, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "coded")

    scratch.drop("counts")

    model, rare = _fit(coded, top["n"].to_numpy(np.float64), total, distinct, scratch)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("model double, base double")
    def score(ids: pd.Series) -> pd.DataFrame:
        return shared.value.score(ids)

    @F.pandas_udf("double")
    def score_rare(places: pd.Series) -> pd.Series:
        return shared.value.score_rare(places)

    rare = rare.select("row", "rare", "rare_known", score_rare("places").alias("rare_moves"))
    scored = coded.select("row", "doc_id", "held_out", (F.size("ids") + 1).cast("long").alias("n_tokens"),
                          F.size("rare").alias("n_rare"), score("ids").alias("s"))
    rare_score = F.coalesce(F.col("rare"), F.lit(0.0))
    end_known = F.lit(int(total > 0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_tokens") - 1 + end_known - F.col("n_rare")
         + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("s.base") + rare_score).alias("base_score"),
        (F.col("s.model") + rare_score + F.coalesce("rare_moves", F.lit(0.0))).alias("score"))
