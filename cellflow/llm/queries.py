"""The corpus operators as queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm import (bpe, class_model, collocations, fingerprints, licenses, mixing, near_duplicates,
                          neighbours, page_text, perplexity, personal_data, token_files, vector_codes)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return perplexity.quality_report(_documents(spark, tables_dir))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return personal_data.personal_data_report(_documents(spark, tables_dir))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bpe.round_trip_digests(_documents(spark, tables_dir))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicates.near_duplicates(_documents(spark, tables_dir), percent=85)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_model.class_model_scores(_documents(spark, tables_dir))


def main_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_text.extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprints.edited_fingerprints(_documents(spark, tables_dir))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return licenses.scan_licenses(_documents(spark, tables_dir))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return token_files.write_and_index(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixing.mix_report(_documents(spark, tables_dir))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_codes.compression_report(_embeddings(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations.mine_phrases(_documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every fiftieth vector."""
    return neighbours.nearest_neighbours(_embeddings(spark, tables_dir), F.col("vec_id") % 50 == 0)
