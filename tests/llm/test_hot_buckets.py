"""Near-duplicate search where many documents share their buckets without being near-duplicates."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm import near_dedup


def template_pages(n: int, words: int, own: int, seed: int) -> list[str]:
    """Made-up pages: the same template, each with its own words at the end; every tenth page is nearly the one before."""
    rng = random.Random(seed)
    template = [f"word{i}" for i in range(words)]
    pages: list[list[str]] = []
    for i in range(n):
        if i % 10 == 9:
            pages.append([*pages[-1][:-1], f"last{i}"])
        else:
            pages.append(template + [f"own{rng.randrange(10**9)}" for _ in range(own + rng.randrange(4))])
    return [" ".join(page) for page in pages]


def test_divided_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CELL", 7)
    texts = template_pages(150, 60, 14, seed=1)
    sets = [set(zip(words, words[1:])) for words in map(str.split, texts)]
    label = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    assert 50 < len(set(label)) < len(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_dedup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(label))


def test_cells_bring_all_sets_of_similar_size_together(spark):
    rows = spark.range(400).select(F.col("id"), (F.col("id") % 200 + 1).alias("n"), F.lit(4).cast("long").alias("parts"))
    for percent in (80, 90, 100):
        left, right = near_dedup.with_cells(rows, rows, percent)
        met = defaultdict(int)
        for row in left.select("cell", F.col("n").alias("a")).join(right.select("cell", F.col("n").alias("b"), "id"), "cell").collect():
            met[row.a, row.id] += 1
        similar = {(a, i) for a in range(1, 201) for i in range(400) if 100 * min(a, i % 200 + 1) >= percent * max(a, i % 200 + 1)}
        # Each size is there twice on the left, and meets each row on the right once.
        assert similar <= met.keys() and set(met.values()) == {2}
    assert right.groupBy("cell").count().agg(F.max("count")).first()[0] < 100
