"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the sorted array of the SIZE smallest distinct hashes. Sketches
of a text's parts merge into that of the whole, and two sketches estimate how
much the texts share. All of it is built from Spark's column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.words import WORD_SQL

SIZE = 128
WIDTH = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def sketch(text: str) -> Column:
    """The sketch of the five-word shingles of a text column, with A-Z as a-z.

    A text of one to four words is a single shingle; one without words, or a
    null, has an empty sketch.
    """
    shingle = ", ".join(f"h[i + {k}]" for k in range(WIDTH))
    return F.expr(f"""
        transform(
          array(transform(regexp_extract_all(translate(coalesce({text}, ''), '{UPPER}', '{LOWER}'),
                                             '{WORD_SQL}', 0), w -> xxhash64(w))),
          h -> case when size(h) = 0 then cast(array() as array<bigint>)
                    when size(h) < {WIDTH} then array(xxhash64(h))
                    else slice(sort_array(array_distinct(transform(
                           sequence(0, size(h) - {WIDTH}), i -> xxhash64({shingle})))), 1, {SIZE}) end)[0]""")


def merge_sketches(a: str, b: str) -> Column:
    """The sketch of two parts together."""
    return F.expr(f"slice(sort_array(array_union({a}, {b})), 1, {SIZE})")


def shingle_count(sketched: Column) -> Column:
    """Estimated distinct shingles: exact below SIZE, else from how dense the smallest hashes lie."""
    share = (F.element_at(sketched, -1) + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    return F.when(F.size(sketched) < SIZE, F.size(sketched).cast("double")).otherwise((SIZE - 1) / share)


def resemblance(a: str, b: str) -> Column:
    """Estimated share of the two texts' shingles that both have; two empty sketches are alike."""
    return F.expr(f"""
        transform(array(slice(sort_array(array_union({a}, {b})), 1, {SIZE})), u ->
          if(size(u) = 0, 1D,
             size(array_intersect(u, array_intersect({a}, {b}))) / cast(size(u) as double)))[0]""")


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if it has none."""
    common = resemblance(a, b) * shingle_count(merge_sketches(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), common / shingle_count(F.col(a))))


def as_text(sketched: str) -> Column:
    """A sketch as a string: ten hexadecimal digits for each hash."""
    return F.expr(f"array_join(transform({sketched}, h -> lpad(hex(shiftrightunsigned(h, 24)), 10, '0')), '')")


def with_next(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Add each document's sketch, and the text and sketch of the next one by ascending doc_id.

    The first follows the last. Null ids come last; rows with the same id
    follow each other by text. The ids are cut into blocks of similar size,
    and the first document of each block also goes to the end of the block
    before, so no task needs more than one block.
    """
    blocks = blocks or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    shares = [k / blocks for k in range(blocks)]
    firsts = docs.agg(F.percentile_approx(order, shares, 10_000)).first()[0] or []
    firsts = F.array(*(F.lit(x).cast("long") for x in sorted(set(firsts)))).cast("array<long>")
    block = F.size(F.filter(firsts, lambda x: x <= order)) - 1
    places = F.when(F.array_contains(firsts, order), F.array(
        F.struct(block.alias("block"), F.lit(False).alias("extra")),
        F.struct(F.pmod(block - 1, F.size(firsts)).alias("block"), F.lit(True).alias("extra")))
    ).otherwise(F.array(F.struct(block.alias("block"), F.lit(False).alias("extra"))))
    placed = (docs.select("doc_id", "text", F.inline(places)).repartition("block")
              .withColumn("sketch", sketch("text")))
    ahead = Window.partitionBy("block").orderBy("extra", F.col("doc_id").asc_nulls_last(), "text")
    return (placed.withColumn("next_text", F.lead("text").over(ahead))
            .withColumn("next_sketch", F.lead("sketch").over(ahead))
            .where("not extra").drop("block", "extra"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint each whole text and an edited copy, and compare both and the next document.

    The edited copy has the start of the next document in place of its own
    second half. Tells how well fingerprints follow a known amount of change.
    """
    half = "cast(floor(n_chars / 2) as int)"
    edited = (with_next(docs.select("doc_id", "text"))
              .withColumn("text", F.coalesce("text", F.lit("")))
              .withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.expr(f"""concat(substring(text, 1, cast(n_chars as int) - {half}),
                                                      substring(coalesce(next_text, ''), 1, {half}))"""))
              .select("doc_id", "n_chars", "sketch", "next_sketch", F.sha2("edited", 256).alias("edited_sha256"),
                      sketch("edited").alias("edited_sketch")))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", as_text("sketch").alias("fingerprint"),
        as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"))
