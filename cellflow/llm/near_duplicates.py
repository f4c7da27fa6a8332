"""Near-duplicate documents by min-max hashing of word shingles.

Every document becomes the set of its five-word shingles. Under each random
permutation both the smallest and the largest shingle are kept. Documents that
agree on one band of five such values are candidates. The lower the similarity
asked for, the more bands there are (25 for 85 %, 37 for 80 %), so that a pair
just similar enough is missed about once in two million. Links are confirmed
on the full sets, and linked documents form groups.

Large groups never expand into all their pairs. Documents with equal sets are
one class. In each band's bucket, every class is first compared with one
centre only. What that connects is settled. In buckets that still hold several
groups, the classes outside the largest group are compared with all others in
blocks of bounded size, and a block returns only links that connect groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.llm.scratch import Scratch
from cellflow.llm.words import chunks, free_name, hash_words, mix
from cellflow.operators.components import connected_components

WIDTH = 5
PERCENT = 85
ROWS = 5
# Largest share of pairs, just similar enough, that agree on no band.
MISSED = 5.5e-7
# Most classes and, about, most shingles on each side of a comparison of two blocks.
BLOCK_CLASSES, BLOCK_SHINGLES = 256, 1 << 20

_U = np.uint64


def band_count(percent: int) -> int:
    """How many bands find nearly all pairs with ``percent`` of their shingles in common."""
    return math.ceil(math.log(MISSED) / math.log(1 - (min(percent, 99) / 100) ** ROWS))


def shingle_sets(texts: list[str], width: int = WIDTH) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = hash_words(texts)
    counts, owner = words.counts, words.owner
    hashes, first = words.windows(width)
    owners = owner[first]
    for size in range(1, width):
        if (counts == size).any():
            short, at = words.windows(size)
            whole = counts[owner[at]] == size
            hashes = np.append(hashes, short[whole])
            owners = np.append(owners, owner[at[whole]])
    order = np.argsort(owners, kind="stable")
    ends = np.searchsorted(owners[order], np.arange(len(texts) + 1))
    hashes = hashes[order]
    return [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _class_of(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles).sum(dtype=_U)])).view(np.int64)[0])


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """One row per non-empty set: the bucket key of each band of its signature."""
    permutations = (bands * ROWS + 1) // 2
    factors = np.random.default_rng(77003).integers(0, 2**62, permutations, dtype=_U) * _U(2) + _U(1)
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * permutations), _U)
    for k, factor in enumerate(factors):
        permuted = ((flat * factor) >> _U(32)).astype(np.uint32)
        values[:, 2 * k] = np.minimum.reduceat(permuted, starts)
        values[:, 2 * k + 1] = np.maximum.reduceat(permuted, starts)
    values = values[:, :bands * ROWS]
    rows = values.reshape(-1, bands, ROWS)
    keys = np.broadcast_to(np.arange(bands, dtype=_U), rows.shape[:2]).copy()
    for k in range(ROWS):
        keys = mix(keys * _U(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def _signer(band_total: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in chunks(texts):
                sets = shingle_sets(texts[a:b])
                part = batch[["doc_id", "text_key"]].iloc[a:b].reset_index(drop=True)
                part["n_shingles"] = [len(s) for s in sets]
                part["class"] = pd.array([_class_of(s) if len(s) else None for s in sets], "Int64")
                full = [i for i, s in enumerate(sets) if len(s)]
                bands = [None] * len(sets)
                if full:
                    for i, keys in zip(full, band_keys([sets[i] for i in full], band_total)):
                        bands[i] = keys
                part["bands"] = pd.Series(bands, dtype=object)
                yield part

    return sign


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for a, b in chunks(texts):
            sets = shingle_sets(texts[a:b])
            yield pd.DataFrame({"class": [_class_of(s) for s in sets],
                                "shingles": [s.view(np.int64) for s in sets]})


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""
    left = sets.select(F.col("class").alias("src"), F.col("shingles").alias("a"))
    right = sets.select(F.col("class").alias("dst"), F.col("shingles").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    return (pairs.join(left, "src").join(right, "dst")
            .select("src", "dst", common.alias("n"), (F.size("a") + F.size("b")).alias("sizes"))
            .where(100 * F.col("n") >= percent * (F.col("sizes") - F.col("n"))).select("src", "dst"))


def joining_links(classes: list[int], groups: list[int], sets: list[np.ndarray],
                  percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join all groups which any link joins.

    Sets of the largest group are not compared with each other. There are
    fewer links than groups, however many pairs are similar.
    """
    label = np.unique(groups, return_inverse=True)[1]
    largest = np.bincount(label).argmax()
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum([0, *sizes[:-1]])
    shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
    links = []
    for i in np.flatnonzero(label != largest):
        own = np.zeros(len(shingles), np.int32)
        own[flat[starts[i]:starts[i] + sizes[i]]] = 1
        common = np.add.reduceat(own[flat], starts)
        similar = 100 * common >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(similar & (label != label[i])):
            if label[j] != label[i]:
                links.append((classes[i], classes[j]))
                label[label == label[j]] = label[i]
        if (label == label[0]).all():
            break
    return links


def _block_joiner(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def join_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The joining links of each run of rows with the same (bucket, low, high)."""
        def rows():
            for batch in batches:
                yield from batch.itertuples(index=False, name=None)

        for _, run in groupby(rows(), key=lambda row: row[:3]):
            links = joining_links(*map(list, zip(*(row[3:] for row in run))), percent)
            if links:
                yield pd.DataFrame(links, columns=["src", "dst"])

    return join_blocks


def _links_between_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the groups (``component``) which still share a bucket.

    In a bucket, blocks of the largest group have the highest numbers. They
    meet only the blocks of other groups, which also meet each other.
    """
    groups = members.groupBy("bucket", "component").agg(
        F.count("*").alias("members"), F.sum("n").alias("shingles"), F.expr("bit_xor(xxhash64(class))").alias("mark"))
    buckets = groups.groupBy("bucket").agg(
        F.max(F.struct("members", "component", "shingles")).alias("main"), F.count("*").alias("groups"),
        F.sum("members").alias("members"), F.sum("shingles").alias("shingles"),
        F.expr("bit_xor(mark)").alias("mark")).where("groups > 1")
    # Similar texts share several buckets, often with the same members; one of those will do.
    buckets = buckets.groupBy("members", "shingles", "mark").agg(
        F.min(F.struct("bucket", "main")).alias("b")).select("b.*", "members", "shingles")

    def blocks(classes: str, shingles: str) -> str:
        return f"cast(ceil(greatest(({classes}) / {BLOCK_CLASSES}, ({shingles}) / {BLOCK_SHINGLES})) as int)"

    placed = (members.join(buckets.select(
        "bucket", F.col("main.component").alias("main"),
        F.expr(blocks("main.members", "main.shingles")).alias("main_blocks"),
        F.expr(blocks("members - main.members", "shingles - main.shingles")).alias("other_blocks")), "bucket")
        .withColumn("own", F.expr("""if(component = main, other_blocks + pmod(xxhash64(class), main_blocks),
                                        pmod(xxhash64(class), other_blocks))"""))
        .withColumn("other", F.explode(F.expr(
            "sequence(0, if(component = main, 0, main_blocks) + other_blocks - 1)")))
        .where("own <> other"))
    return (placed.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                          "class", "component")
            .join(sets, "class").select("bucket", "low", "high", "class", "component", "shingles")
            .repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInPandas(_block_joiner(percent), "src long, dst long").distinct())


def near_duplicate_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Group the documents that near-duplicate links connect.

    Two documents are linked if at least ``percent`` of 100 of all their
    shingles are in both. Returns one row per input row: ``doc_id, text_key`` (the text's
    xxhash64), ``n_shingles``, ``component_id`` (the smallest doc_id in the
    group) and ``kept`` (whether the row has that id). A text without words,
    or a null one, is alone in its group. A null doc_id never counts as the
    smallest, unless the whole group has none; then all its rows are kept.
    """
    scratch = Scratch(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = scratch.save(texts.mapInPandas(
        _signer(band_count(percent)), "doc_id long, text_key long, n_shingles long, class long, bands array<long>"), "signed")
    rows = signed.select("doc_id", "text_key", "n_shingles", "class")

    classes = (signed.where("class is not null").groupBy("class")
               .agg(F.first("n_shingles").alias("n"), F.first("bands").alias("bands")))
    buckets = scratch.save(classes.select("class", "n", F.explode("bands").alias("bucket")), "buckets")
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.save(buckets.join(sizes, "bucket"), "members")
    # What the edited copies of a text have most in common is the text itself: it
    # shares the most and largest buckets, and makes the best centre.
    weights = members.groupBy("class").agg(F.sum("size").alias("weight"))
    weighed = scratch.save(members.join(weights, "class").select("bucket", "class", "n", "weight"), "weighed")
    centres = (weighed.groupBy("bucket").agg(F.max(F.struct("weight", "class")).alias("top"))
               .select("bucket", F.col("top.class").alias("dst")))
    shared = scratch.save(weighed.join(centres, "bucket"), "shared")
    stars = scratch.save(shared.where("class <> dst")
                         .select(F.col("class").alias("src"), "dst").distinct(), "stars")

    # One text of every class that shares a bucket, for its full set.
    wanted = (rows.join(shared.select("class").distinct(), "class", "left_semi")
              .groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
              .select(F.col("one.doc_id").alias("id"), F.col("one.text_key").alias("key")))
    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id"))
                        & (F.col("text_key") == F.col("key")), "left_semi")
    sets = scratch.save(chosen.select("text").mapInPandas(_sets, "class long, shingles array<long>")
                        .dropDuplicates(["class"]), "sets")

    links = scratch.save(_confirmed(stars, sets, percent), "links")
    found = connected_components(links).withColumnRenamed("vertex", "class")
    placed = scratch.save(shared.join(found, "class", "left").select(
        "bucket", "class", "n", F.coalesce("component", "class").alias("component")), "placed")
    more = scratch.save(_links_between_groups(placed, sets, percent), "more_links")
    scratch.drop("sets")

    groups = scratch.save(connected_components(links.unionByName(more))
                          .withColumnRenamed("vertex", "class"), "groups")
    grouped = (rows.join(groups, "class", "left")
               .withColumn("component", F.coalesce("component", "class")))
    smallest = (grouped.where("component is not null").groupBy("component")
                .agg(F.min("doc_id").alias("smallest")))
    component_id = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return (grouped.join(smallest, "component", "left")
            .select("doc_id", "text_key", "n_shingles", component_id.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component_id).alias("kept")))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document: the size of its shingle set, its group and whether it stays."""
    return near_duplicate_groups(docs, percent).drop("text_key")


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that repeat another: one stays per group.

    Rows that share both doc_id and text count as repeated, so one of them stays.
    """
    own_id, own_key = (free_name(docs.columns, name) for name in ("kept_id", "kept_key"))
    kept = (near_duplicate_groups(docs, percent).where("kept").select("doc_id", "text_key", "component_id")
            .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("text_key"))
                     .alias("own"))
            .agg(F.min(F.struct("doc_id", "text_key")).alias("one"))
            .select(F.col("one.doc_id").alias(own_id), F.col("one.text_key").alias(own_key)))
    joined = docs.join(kept, docs["doc_id"].eqNullSafe(F.col(own_id))
                       & F.xxhash64("text").eqNullSafe(F.col(own_key)), "left_semi")
    return joined.dropDuplicates(["doc_id", "text"])
