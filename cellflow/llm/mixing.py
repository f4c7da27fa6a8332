"""Mix sources to target weights by pivotal dependent rounding.

A source's target asks for the same, usually fractional, number of copies of
each of its documents. Rounding each alone would miss the target by chance.
Instead two fractions at a time exchange words, in a random direction that
keeps both expectations, until one document has a whole number of copies. The
sum stays the same in every exchange, so a source ends within half a document
of its target.

Exchanges run inside small groups of documents. Each group leaves one
unsettled document, and these meet in the groups of the next level of a tree,
so no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.llm.scratch import Scratch
from cellflow.llm.words import WORD_SQL

MAX_COPIES = 3
GROUP = 256
SEED = 20

_SETTLED = "array<struct<unit:bigint,up:int>>"
# One exchange between the unsettled document s and the next one, x. ``rise`` and
# ``fall`` are the words that s can gain and lose while both stay within 0 and 1 copies.
_EXCHANGE = f"""
    aggregate(members, cast(null as struct<unit:bigint,words:double,p:double,settled:{_SETTLED}>),
      (s, x) -> if(s is null,
        named_struct('unit', x.unit, 'words', x.words, 'p', x.p, 'settled', cast(array() as {_SETTLED})),
        transform(array(named_struct(
            'rise', least((1 - s.p) * s.words, x.p * x.words),
            'fall', least(s.p * s.words, (1 - x.p) * x.words),
            'u', (xxhash64(s.unit, x.unit, {SEED}) & 9007199254740991) / 9007199254740992D)),
          v -> case
            when v.u * (v.rise + v.fall) < v.fall and (1 - s.p) * s.words <= x.p * x.words then
              named_struct('unit', x.unit, 'words', x.words, 'p', greatest(x.p - v.rise / x.words, 0D),
                           'settled', array_append(s.settled, named_struct('unit', s.unit, 'up', 1)))
            when v.u * (v.rise + v.fall) < v.fall then
              named_struct('unit', s.unit, 'words', s.words, 'p', least(s.p + v.rise / s.words, 1D),
                           'settled', array_append(s.settled, named_struct('unit', x.unit, 'up', 0)))
            when s.p * s.words <= (1 - x.p) * x.words then
              named_struct('unit', x.unit, 'words', x.words, 'p', least(x.p + v.fall / x.words, 1D),
                           'settled', array_append(s.settled, named_struct('unit', s.unit, 'up', 0)))
            else
              named_struct('unit', s.unit, 'words', s.words, 'p', greatest(s.p - v.fall / s.words, 0D),
                           'settled', array_append(s.settled, named_struct('unit', x.unit, 'up', 1)))
          end)[0]))"""


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source, given rows of (source, words).

    Sources by code point, null last, weigh 1, 2, 3 and so on in turn, and
    share the size of the whole corpus. None gives more than three times its
    size; the others share what it cannot give, by weight. Returns one row
    per source: ``source, source_size, units, target``. Only this table, of
    one row per source, is sorted as a whole.
    """
    sources = sizes.groupBy("source").agg(F.sum("words").cast("long").alias("source_size"),
                                          F.count("*").alias("units"))
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    most = MAX_COPIES * F.col("source_size")
    before = Window.orderBy(most / F.col("weight"), "weight", F.col("source").asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    # The words per unit of weight, if just the sources before this one give all they can.
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = weighed.withColumn("level", level)
    final = F.max(F.when(most / F.col("weight") >= F.col("level"), F.col("level"))).over(every)
    return levels.withColumn("final", final).select(
        "source", "source_size", "units",
        F.least(most.cast("double"), F.col("final") * F.col("weight")).alias("target"))


def document_copies(docs: DataFrame) -> DataFrame:
    """How many times the mix takes each document.

    Returns ``unit`` (the xxhash64 of doc_id, source and text), ``source,
    size`` (the text's words), ``source_size, target`` and ``copies``. Rows
    that agree in all three columns are one unit, are taken equally often and
    give one row. Null texts have no words and are never taken. Depends on
    the rows alone, so reruns agree.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.expr(f"regexp_count(text, '{WORD_SQL}')"), F.lit(0)).cast("long")
    units = scratch.save(
        docs.select(unit_key().alias("unit"), "source", size.alias("size"))
        .groupBy("unit", "source").agg(F.first("size").alias("size"), F.sum("size").alias("words")), "units")
    targets = scratch.save(source_targets(units), "targets")
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = scratch.save(
        units.alias("u").join(targets.alias("t"), F.expr("u.source <=> t.source"))
        .select("u.unit", "u.source", "u.size", "u.words", "t.source_size", "t.target", "t.units",
                F.floor(share).alias("whole"), (share - F.floor(share)).alias("p")), "placed")

    rest = (placed.where("words > 0").select("source", "units", "unit", F.col("words").cast("double"), "p")
            .withColumn("group", F.abs(F.xxhash64("unit", F.lit(SEED)) % 2**40)))
    most = targets.agg(F.coalesce(F.max("units"), F.lit(0))).first()[0]
    settled, level = [], 0
    while True:
        level += 1
        groups = F.ceil(F.col("units") / float(GROUP) ** level)
        folded = scratch.save(
            rest.groupBy("source", "units", (F.col("group") % groups).alias("group"))
            .agg(F.sort_array(F.collect_list(F.struct("unit", "words", "p"))).alias("members"))
            .select("source", "units", "group", F.expr(_EXCHANGE).alias("s")), f"level{level}")
        settled.append(folded.select(F.inline("s.settled")))
        rest = folded.select("source", "units", "s.unit", "s.words", "s.p", "group")
        if most <= GROUP ** level:
            break
    # One document per source is left: the nearer whole number keeps the total closest.
    ups = rest.select("unit", (F.col("p") >= 0.5).cast("int").alias("up"))
    for part in settled:
        ups = ups.unionByName(part)
    return (placed.join(ups, "unit", "left")
            .select("unit", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.col("whole") + F.coalesce("up", F.lit(0)))
                    .otherwise(0).alias("copies")))


def unit_key():
    return F.xxhash64("doc_id", "source", "text")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    copies = document_copies(docs)
    return (docs.select("doc_id", unit_key().alias("unit")).join(copies, "unit")
            .select("doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with its columns."""
    copies = document_copies(docs).where("copies > 0").select(F.col("unit").alias("__unit"), "copies")
    joined = docs.withColumn("__unit", unit_key()).join(copies.withColumnRenamed("copies", "__copies"), "__unit")
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))) \
        .select(*docs.columns)
