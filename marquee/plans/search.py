"""Search for titles by their names: a stored word index, and phrases ranked with it (BM25)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import name_key
from marquee.operators.ranking import top_k_per_group

POSTINGS = "word string, tconst string, uses bigint, length bigint, numVotes int"
PHRASES = ("harbor lights", "the secret garden", "ТИХИЙ берег", "夜の港")


def words(text: Column) -> Column:
    """Runs of letters, marks and digits after Unicode NFKC and case folding."""
    return F.regexp_extract_all(name_key(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def write_index(cat: Catalog, path: str) -> None:
    """Write the word index of all titles by all their different names.

    ``words``: one row per word and title, with how often the names use it, sorted by word so that a search
    reads only its own words; ``titles``: the names to show, sorted by id; ``totals``: the number of titles
    and their mean length in words.
    """
    names = reduce(DataFrame.unionByName, [
        cat.titles.select("tconst", F.col("primaryTitle").alias("name")), cat.titles.select("tconst", F.col("originalTitle").alias("name")),
        cat.akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("name")),
    ]).where("name is not null").distinct().join(cat.titles.select("tconst"), "tconst", "left_semi")
    uses = names.select("tconst", F.explode(words(F.col("name"))).alias("word")).groupBy("word", "tconst").agg(F.count(F.lit(1)).alias("uses"))
    lengths = uses.groupBy("tconst").agg(F.sum("uses").alias("length"))
    votes = cat.ratings.select("tconst", "numVotes")
    postings = uses.join(lengths.join(votes, "tconst", "left"), "tconst").select("word", "tconst", "uses", "length", "numVotes")
    # A frequent word's titles are spread over several files.
    postings.repartitionByRange("word", "tconst").sortWithinPartitions("word", "tconst").write.mode("overwrite").parquet(f"{path}/words")
    cat.titles.select("tconst", "primaryTitle").repartitionByRange("tconst").sortWithinPartitions("tconst").write.mode("overwrite").parquet(f"{path}/titles")
    stored = cat.titles.sparkSession.read.schema(POSTINGS).parquet(f"{path}/words")
    totals = stored.groupBy("tconst").agg(F.first("length").alias("length")).agg(F.count(F.lit(1)).alias("titles"), F.avg("length").alias("mean_length"))
    totals.write.mode("overwrite").parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, phrases: Sequence[str], k: int = 10, saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """The best ``k`` titles for each phrase, from a stored index: those with any of its words, ranked by BM25.

    Case and the order of words don't matter. Ties go to the title with more votes, then to the smaller id.
    Only the index's rows of the phrases' words are read.
    """
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    terms = asked.select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word")).collect()
    found = spark.read.schema(POSTINGS).parquet(f"{path}/words").where(F.col("word").isin(sorted({term.word for term in terms})))
    totals = spark.read.schema("titles bigint, mean_length double").parquet(f"{path}/totals").first()
    titles, mean_length = F.lit(totals.titles), totals.mean_length or 1.0
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    # One row per word of the phrases.
    weighed = spark.createDataFrame(terms, "phrase string, word string").join(holders, "word").withColumn(
        "weight", F.log(1 + (titles - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    )
    spare = saturation * (1 - length_share + length_share * F.col("length") / mean_length)
    score = F.col("weight") * (saturation + 1) * F.col("uses") / (F.col("uses") + spare)
    scored = found.join(weighed, "word").groupBy("phrase", "tconst", "numVotes").agg(F.round(F.sum(score), 6).alias("score"))
    best = top_k_per_group(scored, ["phrase"], [F.desc("score"), F.desc_nulls_last("numVotes"), F.col("tconst")], k)
    names = spark.read.schema("tconst string, primaryTitle string").parquet(f"{path}/titles")
    return best.join(names, "tconst").select("phrase", F.col("rank").cast("int").alias("rank"), "tconst", "primaryTitle", "score")
