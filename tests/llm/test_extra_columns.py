"""Operators that keep documents leave further columns alone, whatever their names. The texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination, line_quality, near_dedup, source_mix

NAMES = ["mix", "doc", "size", "target", "source_size", "source_docs", "target_source", "group", "rate", "place", "row_key", "text_key", "quality_score", "label", "id"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    words = ["w" + str(i) for i in range(300)]
    rows = [(i, " ".join(rng.choice(words) for _ in range(30)), rng.choice(["a", "b", None])) for i in range(60)]
    rows += [(100 + i, rows[i][1], "b") for i in range(5)] + [(None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.select("*", *[F.concat(F.lit(name), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in NAMES])


@pytest.mark.parametrize("stage", [
    lambda docs: line_quality.without_low_quality(docs, line_quality.train(docs, docs.select("doc_id", F.lit(1).alias("quality")))),
    lambda docs: near_dedup.without_near_duplicates(docs, length=5),
    lambda docs: decontamination.without_contaminated(docs, docs.where("doc_id < 3").select(F.col("doc_id").alias("item_id"), "text")),
    source_mix.mixed,
])
def test_further_columns_come_back(docs, stage):
    kept = stage(docs)
    rows = kept.collect()
    assert kept.columns == docs.columns and len(rows) > 30
    for row in rows:
        assert all(row[name] == f"{name}{-1 if row.doc_id is None else row.doc_id}" for name in NAMES)
