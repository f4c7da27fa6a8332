"""From raw documents to token ids of a clean, deduplicated and balanced corpus.

Each stage takes what the one before kept. ``run`` writes every stage's result
to the shared checkpoint folder and reads it again, so a lost executor costs
some tasks of one stage, never an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.llm import bpe, mixing, near_duplicates, perplexity, personal_data
from cellflow.llm.scratch import Scratch


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules or their language's perplexity band reject."""
    return perplexity.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its shingles."""
    return near_duplicates.drop_near_duplicates(docs, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a kind's name in place of each piece of personal data."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and drop documents so that each source has its target share."""
    return mixing.mix(docs)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The corpus as token ids, each checked to decode to its text."""
    coded = bpe.decode(bpe.encode(docs.select("doc_id", "source", "text")))
    return coded.selectExpr("doc_id", "source", "ids", "cast(size(ids) as long) as n_tokens",
                            "data = cast(coalesce(text, '') as binary) as decodes")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the encoded corpus."""
    scratch = Scratch(spark)
    docs, last = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        if last:
            scratch.drop(last)
        last = name.replace(" ", "-")
    return docs
