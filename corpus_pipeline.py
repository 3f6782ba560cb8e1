"""From raw documents to stored token ids: a corpus prepared for training in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written as Parquet and read
again as the next stage's documents. The folder holds the tables that stages consult (labels, benchmark).
Stages before the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, line_quality, near_dedup, source_mix, token_store
from marquee.llm.jobs import outside_hold_out, tokenizer_file
from marquee.llm.tables import read_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are more likely good than bad; labels of two thirds of the ids are learned from."""
    model = line_quality.train(docs, read_table(spark, folder, "labels").where(outside_hold_out()))
    return line_quality.without_low_quality(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, which share most of their five-word passages."""
    return near_dedup.without_near_duplicates(docs, length=5)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten-word passages of the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights: some documents repeated, some left out."""
    return source_mix.mixed(docs)


def store_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in files, and each document's place in them."""
    return token_store.store_tokens(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("token storage", store_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is kept in the shared work folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
