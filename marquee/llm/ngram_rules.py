"""Quality rules: simple counts per document, and how likely its word n-grams are in trusted text.

Every distinct word and word pair of the corpus has a weight: the logarithm of its share in trusted
documents against its share in the whole corpus. A document is dropped if the mean weight of its
n-grams falls below a threshold: it is made of what trusted text avoids. The weights of frequent
n-grams are sent to the documents; the other n-grams are shuffled once, to be counted and weighed
together. So weights stay as sharp on a large corpus as on a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import NO_SPACE, bound, spaced_words, total

WINDOW = 5


def joined(left: Column, right: Column, gap: int) -> Column:
    """Hashes of each left element with the right one ``gap`` places further on."""
    count = F.greatest(F.least(F.size(left), F.size(right) - gap), F.lit(0))
    return F.zip_with(F.slice(left, 1, count), F.slice(right, gap + 1, count), lambda a, b: F.xxhash64(a, b))


def hashed(rows: DataFrame) -> DataFrame:
    """Adds the hashes of all words and of all pairs of neighbouring words."""
    singles = rows.withColumn("singles", F.transform("words", lambda word: F.xxhash64(word)))
    return singles.withColumn("pairs", joined(F.col("singles"), F.col("singles"), 1))


def text_key() -> Column:
    """Tells rows apart by id and text, also where ids repeat or are missing."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def grams(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per word and per pair of neighbouring words, as a hash."""
    return hashed(rows).select(*columns, F.explode(F.concat("singles", "pairs")).alias("gram"))


def weight(n: Column, good: Column, share: float, prior: int) -> Column:
    """The log-likelihood ratio of an n-gram, in millionths: whole numbers add up to the same sum in any order."""
    return F.round(F.log((good + prior) / (n * share + prior)) * 1_000_000).cast("long")


def mean_weights(docs: DataFrame, trusted: DataFrame, prior: int, sampled: int = 16, most_frequent: int = 1 << 20) -> DataFrame:
    """The mean weight of each text's n-grams (key, llr); texts without words have no row.

    ``trusted`` has the doc_id of trusted documents. ``prior`` n-grams in expected proportion are added
    to each count, so rare n-grams weigh little. Every n-gram is counted in all documents. One text in
    ``sampled`` only tells which n-grams are frequent, at most ``most_frequent``: their weights go to the
    documents, while the other n-grams are shuffled to be counted and weighed in one place.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct().withColumn("good", F.lit(True))
    texts = docs.select(text_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    in_sample = F.pmod("key", F.lit(sampled)) == 0
    sizes = texts.select("doc_id", in_sample.alias("in_sample"), F.greatest(2 * F.size(spaced_words(F.col("text"))) - 1, F.lit(0)).cast("long").alias("n"))
    sums = sizes.join(ids, "doc_id", "left").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n"))).alias("good"), F.sum(F.when(F.col("in_sample"), F.col("n"))).alias("sample")
    ).first()
    share = (sums.good or 0) / (sums.n or 1)
    marked = texts.join(ids, "doc_id", "left").select("key", F.col("good").isNotNull().alias("good"), spaced_words(F.col("text")).alias("words"))
    found = grams(marked, "key", "good")
    # The hints are safe: no more than most_frequent n-grams can each have that part of the sample.
    frequent = F.broadcast(
        grams(texts.where(in_sample).select(spaced_words(F.col("text")).alias("words")))
        .groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") * most_frequent >= (sums.sample or 0)).select("gram")
    )
    counts = found.join(frequent, "gram").groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"))
    weights = F.broadcast(counts.select("gram", weight(F.col("n"), F.col("good"), share, prior).alias("weight")))
    same = Window.partitionBy("gram")
    rare = found.join(frequent, "gram", "left_anti").select(
        "key", weight(F.count(F.lit(1)).over(same), F.count_if("good").over(same), share, prior).alias("weight")
    )
    weighed = found.join(weights, "gram").select("key", "weight").unionByName(rare)
    return weighed.groupBy("key").agg((F.sum("weight") / F.count(F.lit(1)) / 1_000_000).alias("llr"))


def repeated_words(pairs: Column) -> Column:
    """How many words stand in windows of WINDOW words that occur at least twice in the text.

    Windows are put together from hashes of neighbouring words: two pairs, and the pair one further on.
    """
    windows = bound(joined(pairs, pairs, 2), lambda fours: joined(fours, pairs, 3))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = bound(ordered, lambda rows: F.array_sort(F.array_compact(F.transform(rows, lambda row, i: F.when(
            (row["h"] == F.get(rows, i - 1)["h"]) | (row["h"] == F.get(rows, i + 1)["h"]), row["i"]
        )))))
        return bound(places, lambda at: total(F.transform(
            at, lambda place, i: F.least(F.coalesce(F.get(at, i + 1) - place, F.lit(WINDOW)), F.lit(WINDOW))
        )))

    return bound(windows, lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)
    ).otherwise(F.lit(0).cast("bigint")))


def judge(
    docs: DataFrame, trusted: DataFrame, threshold: float = -0.15, min_words: int = 10, max_repeated_percent: int = 20,
    prior: int = 10,
) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text; further columns are ignored):

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of #*$%&|<>), ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words``, ``base_failed`` (too few words
    or too many repeated ones), ``llr`` (mean weight, 0 without words) and ``kept``. Missing and empty
    texts have no words and fail. Without trusted documents every weight is 0 and the counts decide.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(text_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), spaced_words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NO_SPACE))
    counted = hashed(rows).select(
        "key", "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("pairs")).alias("n_repeat_words"),
    )
    scored = counted.join(mean_weights(docs, trusted, prior), "key", "left").drop("key").withColumn("llr", F.coalesce("llr", F.lit(0.0)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold))
