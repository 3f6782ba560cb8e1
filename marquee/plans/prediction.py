"""Predict a title's average rating from catalog facts with a Spark ML pipeline.

Features come from the titles themselves (type, genres, era, runtime, adult flag), their credits
(how many, how many distinct people, how many actors), their crew (directors, writers) and
their alternative titles (how many, regions, languages) - never from rating values. Per-title
counts are aggregated before joining, so every join is one row per title. Training and scoring
are distributed: the model is a regularised linear regression fitted by MLlib.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions import list_items
from marquee.plans.cleaning import clean_titles

NUMERIC_FEATURES = (
    "startYear", "log_runtime", "isAdult", "span", "credits", "people", "actors",
    "directors_n", "writers_n", "akas_n", "regions_n", "languages_n", "has_runtime", "has_year",
)


def title_features(cat: Catalog) -> DataFrame:
    """One row per cleaned title: tconst, titleType, genre list and the numeric features."""
    credits = cat.principals.groupBy("tconst").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("nconst").alias("people"),
        F.count_if(F.col("category").isin("actor", "actress")).alias("actors"),
    )
    crew = cat.crew.select(
        "tconst",
        F.coalesce(F.size(list_items("directors")), F.lit(0)).alias("directors_n"),
        F.coalesce(F.size(list_items("writers")), F.lit(0)).alias("writers_n"),
    )
    akas = cat.akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count(F.lit(1)).alias("akas_n"),
        F.count_distinct("region").alias("regions_n"),
        F.count_distinct("language").alias("languages_n"),
    )
    titles = clean_titles(cat.titles).select(
        "tconst",
        F.coalesce(F.col("titleType"), F.lit("unknown")).alias("titleType"),
        list_items("genres").alias("genre_list"),
        F.col("startYear").cast("double").alias("startYear"),
        F.log1p(F.col("runtimeMinutes").cast("double")).alias("log_runtime"),
        F.col("isAdult").cast("double").alias("isAdult"),
        F.coalesce(F.col("endYear") - F.col("startYear"), F.lit(0)).cast("double").alias("span"),
        F.col("runtimeMinutes").isNotNull().cast("double").alias("has_runtime"),
        F.col("startYear").isNotNull().cast("double").alias("has_year"),
    )
    joined = titles.join(credits, "tconst", "left").join(crew, "tconst", "left").join(akas, "tconst", "left")
    counts = ["credits", "people", "actors", "directors_n", "writers_n", "akas_n", "regions_n", "languages_n"]
    return joined.select(
        "tconst", "titleType", "genre_list", "startYear", "log_runtime", "isAdult", "span", "has_runtime", "has_year",
        *[F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in counts],
    )


def _held_out(tconst: Column) -> Column:
    """Titles whose id ends in 0 are kept out of training, to measure the model on."""
    return tconst.endswith("0")


def feature_pipeline() -> Pipeline:
    """Unsupervised feature stages: impute, encode the type, multi-hot the genres, assemble."""
    imputed = [f"{c}_i" for c in ("startYear", "log_runtime")]
    return Pipeline(stages=[
        Imputer(inputCols=["startYear", "log_runtime"], outputCols=imputed, strategy="median"),
        StringIndexer(inputCol="titleType", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec", binary=True, minDF=1.0),
        VectorAssembler(
            inputCols=[*imputed, *[c for c in NUMERIC_FEATURES if c not in ("startYear", "log_runtime")],
                       "type_vec", "genre_vec"],
            outputCol="features",
            handleInvalid="keep",
        ),
    ])


def rating_prediction(
    cat: Catalog, reg_params: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0), seed: int = 7
) -> DataFrame:
    """Predicted rating in [1, 10] for every cleaned title, from a model trained on rated titles
    whose id does not end in 0 (those are held out for measuring it).

    Feature stages are fitted once, on the training titles; only the regression is tuned. Its regularisation strength is
    chosen on a validation split of the training titles, so when the features carry little
    signal the model shrinks towards the mean rating instead of fitting noise. The per-title
    features and training vectors are kept in memory (spilling to disk if needed) only while the
    stages and candidates are fitted; the returned predictions recompute features lazily.
    """
    per_title = title_features(cat).persist(StorageLevel.MEMORY_AND_DISK)
    labels = cat.ratings.where(F.col("averageRating").isNotNull()).select(
        "tconst", F.col("averageRating").alias("label")
    )
    rated = per_title.join(labels, "tconst").where(~_held_out(F.col("tconst")))
    features = feature_pipeline().fit(rated)
    training = features.transform(rated).select("tconst", "features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    regression = LinearRegression(labelCol="label", elasticNetParam=0.0, standardization=True, maxIter=50)
    search = TrainValidationSplit(
        estimator=regression,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(reg_params)).build(),
        evaluator=RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse"),
        trainRatio=0.8,
        seed=seed,
        parallelism=len(reg_params),
    )
    model = search.fit(training).bestModel
    training.unpersist()
    per_title.unpersist()
    scored = model.transform(features.transform(title_features(cat)))
    return scored.select(
        "tconst", F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0)).alias("predicted_rating")
    )
