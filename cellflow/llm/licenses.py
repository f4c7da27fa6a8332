"""Find licence notices in documents with a trained paragraph classifier.

Paragraphs end at blank lines, so a notice may be wrapped over several lines.
Where a paragraph speaks of licences or permissions, a multinomial logistic
regression over hashed one- and two-word n-grams names the licence family of
the words around, or calls them unknown. How sure it must be is set on
passages it was not trained on. A comparison with the family's templates then
confirms the prediction. Training, scoring and comparison all use Spark's own
functions and its ML library.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wordings that name or grant a licence, by family; what notices put around them varies.
TEMPLATES = {
    "apache-2.0": ["under the Apache License, Version 2.0", "under the Apache License 2.0", "Apache 2.0 License",
                   "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["under the BSD License", "under a BSD license", "BSD 2-Clause License", "BSD 3-Clause License",
            "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["License: CC BY", "under CC BY", "under CC-BY-4.0", "Creative Commons Attribution 4.0",
              "Creative Commons Attribution 3.0", "Creative Commons Attribution License"],
    "cc-by-nc": ["License: CC BY-NC", "under CC BY-NC", "under CC-BY-NC-4.0",
                 "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["License: CC BY-SA", "under CC BY-SA", "under CC-BY-SA-4.0",
                 "Creative Commons Attribution-ShareAlike"],
    "gpl": ["GNU General Public License", "under the GNU GPL", "under the GPL license",
            "SPDX-License-Identifier: GPL-2.0-only", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["GNU Lesser General Public License", "under the GNU LGPL", "SPDX-License-Identifier: LGPL-3.0-or-later"],
    "mit": ["under the MIT License", "under an MIT license", "under MIT license", "The MIT License (MIT)",
            "MIT License Copyright", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["Mozilla Public License", "SPDX-License-Identifier: MPL-2.0"],
}
UNKNOWN = "unknown"
# At most so many documents give a passage for the unknown class.
MAX_SAMPLED_DOCUMENTS = 1000
FEATURES = 1 << 14
# Share of unknown passages that the classifier alone may take for a licence.
FALSE_SHARE = 0.001
# Share of a template's word pairs that a confirmed passage holds.
SIMILARITY = 0.8
# Every template has one of these words. The first pattern finds them in a text, the second in one of its words.
MENTION = r"(?i)licen[cs]|permission|redistribut|creative|\bcc(?:\s|-by)|\bgpl|\blgpl"
MENTION_WORD = "licen[cs]|^permission$|^redistribut|^creative$|^cc(?:$|-by)|^l?gpl"
# Words are looked at in passages, which start STEP words before the STEP words that hold a mention.
STEP, PASSAGE = 8, 32

_WORDS = "regexp_extract_all(lower({}), '[\\\\p{{L}}\\\\p{{N}}]+(?:[.-][\\\\p{{L}}\\\\p{{N}}]+)*', 0)"
# The array is bound to a name first, so that it is worked out once and not for each word.
_PAIRS = ("transform(array({}), w -> if(size(w) < 2, w, transform(sequence(1, size(w) - 1), "
          "i -> concat_ws(' ', w[i - 1], w[i]))))[0]")


def passages(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, words): the words around each mention of a licence in the whole texts.

    Mentions close together share a passage, so all passages of a text
    together hold at most four times its words.
    """
    paragraphs = (docs.where(F.col("text").rlike(MENTION))
                  .select("doc_id", F.posexplode(F.split("text", r"\n[ \t\r]*\n")).alias("paragraph", "part"))
                  .where(F.col("part").rlike(MENTION)))
    words = paragraphs.select("doc_id", "paragraph", F.explode(F.array(F.expr(_WORDS.format("part")))).alias("words"))
    steps = F.array_distinct(F.filter(F.transform("words", lambda w, i: F.when(
        w.rlike(MENTION_WORD), F.floor(i / STEP).cast("int"))), lambda step: step.isNotNull()))
    start = F.greatest(F.col("step") * STEP - STEP, F.lit(0)) + 1
    return (words.select("*", F.explode(steps).alias("step"))
            .select("doc_id", "paragraph", F.slice("words", start, F.lit(PASSAGE)).alias("words")))


def _ordinary_passages(docs: DataFrame) -> DataFrame:
    """Words of one place in each of at most MAX_SAMPLED_DOCUMENTS documents, both chosen by a hash.

    Documents that mention a licence are left out: the words might be part of a notice.
    """
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
    share = 4_000_000 * MAX_SAMPLED_DOCUMENTS // max(docs.count(), 1)
    place = (F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - 8 * PASSAGE, F.lit(1))) + 1).cast("int")
    return (docs.where((draw < share) & (F.length("text") > 0) & ~F.col("text").rlike(MENTION))
            .select(draw.alias("draw"), F.substring("text", place, F.lit(8 * PASSAGE)).alias("part"))
            .orderBy("draw", "part").limit(MAX_SAMPLED_DOCUMENTS)
            .select(F.slice(F.expr(_WORDS.format("part")), 2, PASSAGE).alias("words")).where("size(words) > 0"))


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())


def _shares(words: str) -> Column:
    """The share of each template's word pairs that ``words`` holds, with the template's family."""
    return F.transform(F.array(F.expr(_PAIRS.format(words))), _shares_of)[0]


def _shares_of(pairs: Column) -> Column:
    shares = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            words = _template_words(text)
            own = {f"{a} {b}" for a, b in zip(words, words[1:])}
            common = F.size(F.array_intersect(pairs, F.array(*map(F.lit, sorted(own)))))
            shares.append(F.struct((common / float(len(own))).alias("share"), F.lit(family).alias("family")))
    return F.array(*shares)


def train(docs: DataFrame) -> tuple[LogisticRegressionModel, list[str], float]:
    """Fit the classifier; returns it, the family of each label, and the probability it must reach.

    Licence examples are the templates, the long ones also without some of
    their words, alone and amid words of ordinary passages. Unknown examples are
    passages of a bounded sample of documents. Every fourth one only
    calibrates.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *TEMPLATES]
    others = _ordinary_passages(docs).select("words", F.xxhash64("words").alias("draw")).cache()
    # Held passages must not be seen in training, not even around a notice.
    around = (others.where("draw % 4 <> 0").groupBy(F.pmod("draw", F.lit(61)).alias("slot"))
              .agg(F.min("words").alias("around")))
    templates = spark.createDataFrame(
        [(float(label), _template_words(text)) for label, family in enumerate(families) if family != UNKNOWN
         for text in TEMPLATES[family]], "label double, template array<string>")
    # Short ones would lose the licence's name.
    cut = F.expr("filter(template, (w, i) -> size(template) < 10 or pmod(xxhash64(w, i, copy), 10) >= copy % 3)")
    notices = (templates.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(31))))
               .withColumn("slot", F.pmod(F.xxhash64("template", "copy"), F.lit(61)))
               .join(around, "slot", "left").withColumn("around", F.coalesce("around", F.array().cast("array<string>")))
               .select("label", F.when(F.col("copy") % 8 == 0, cut).otherwise(F.concat(
                   F.slice("around", F.lit(1), F.col("copy")), cut, F.slice("around", F.col("copy") + 1, F.lit(PASSAGE)))
               ).alias("words"), F.lit(False).alias("held")))
    unknown = others.select(F.lit(0.0).alias("label"), "words", (F.col("draw") % 4 == 0).alias("held"))
    # A small corpus gives few unknown examples; together they weigh as much as all notices.
    n_notices, n_unknown = 32 * sum(map(len, TEMPLATES.values())), others.where("draw % 4 <> 0").count()
    weight = F.when(F.col("label") == 0, n_notices / max(n_unknown, 1)).otherwise(1.0)
    # A few thousand short rows: two tasks take less time than many.
    examples = _features(notices.unionByName(unknown).withColumn("weight", weight)).repartition(2).cache()
    model = (LogisticRegression(maxIter=20, regParam=1e-4, family="multinomial", weightCol="weight")
             .fit(examples.where("not held")))
    surest = model.transform(examples.where("held")).select(
        (1 - vector_to_array("probability")[0]).alias("p"))
    bound = surest.agg(F.percentile_approx("p", 1 - FALSE_SHARE, 10_000)).first()[0]
    examples.unpersist()
    others.unpersist()
    return model, families, max(0.5, bound or 0.0)


def _features(rows: DataFrame) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(rows.withColumn("grams", F.expr(f"concat(words, {_PAIRS.format('words')})")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licence notices of each whole document.

    Returns one row per doc_id: ``licenses`` (confirmed families, sorted),
    ``n_notices`` (paragraphs with a notice, counted once per family), and the
    best notice's ``probability`` and ``similarity``, which are null without
    one. Null, empty and clean texts have no licence. Rows that repeat a
    doc_id are read as one document.
    """
    docs = docs.select("doc_id", "text")
    model, families, bound = train(docs)
    scored = model.transform(_features(passages(docs))).select(
        "doc_id", "paragraph", "words", "prediction", vector_to_array("probability").alias("p"))
    likely = (scored.where((F.col("prediction") > 0) & (1 - F.col("p")[0] >= bound))
              .withColumn("family", F.array(*map(F.lit, families))[F.col("prediction").cast("int")]))
    own = F.filter(_shares("words"), lambda s: s["family"] == F.col("family"))
    notices = (likely.withColumn("similarity", F.array_max(own)["share"]).where(F.col("similarity") >= SIMILARITY)
               .select("doc_id", F.struct("paragraph", "family").alias("notice"), "similarity",
                       (1 - F.col("p")[0]).alias("probability")))
    every = docs.select("doc_id", *(F.lit(None).cast(notices.schema[c].dataType).alias(c) for c in notices.columns[1:]))
    return (every.unionByName(notices).groupBy("doc_id")
            .agg(F.collect_set("notice").alias("notices"),
                 F.max("probability").alias("probability"), F.max("similarity").alias("similarity"))
            .select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("licenses"),
                    F.size("notices").cast("long").alias("n_notices"), "probability", "similarity"))
