"""Entry points over a folder of stored tables (``<folder>/<table>.parquet``).

Each job takes (spark, folder), runs one operator of this package over a whole table with production
parameters, and returns one row per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontamination, filter_audit, line_quality, near_dedup, ngram_rules, page_text, personal_data, source_mix, token_counts, token_store, warc, whitening,
)
from marquee.llm.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def outside_hold_out() -> Column:
    """Whether a document may be learned from: two thirds of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 != 1


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the words and items of ten-word benchmark passages that they hold."""
    found = decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hit_spans") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the line model's quality score; a third of the labels is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = line_quality.train(docs, read_table(spark, folder, "labels").where(outside_hold_out()))
    scored = line_quality.score_documents(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", (~outside_hold_out()).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their size in bytes and tokens, and whether they exceed 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the group of near-duplicates that they belong to."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and store the corpus; documents with their place and checksum, read back from the files."""
    return token_store.store_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with how many words a mix of sources by target weights takes of them."""
    planned = source_mix.plan_mix(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return planned.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their counts and the verdict of rules and n-grams; good labels name trusted text."""
    trusted = read_table(spark, folder, "labels").where("quality = 1").where(outside_hold_out())
    return ngram_rules.judge(read_table(spark, folder, "documents"), trusted)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back: payload size and digest, and what revisits what."""
    found = warc.archive_pages(read_table(spark, folder, "pages"), payloads=False)
    return found.select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the places of mail and network addresses, card and phone numbers."""
    docs = read_table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_field(docs))
    count = lambda kind: F.size(F.filter("patterns", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.written(F.col("patterns")), 256).alias("base_sha256"),
        personal_data.written(F.concat("patterns", "added")).alias("spans"), F.size("added").cast("long").alias("n_added"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings in 16 whitened coordinates; entries are taken in steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings")
    return whitening.whiten(vectors.select("vec_id", whitening.whole_steps(F.col("embedding")).alias("x")))


def filter_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.filter_effects(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, folder, "pages"))
