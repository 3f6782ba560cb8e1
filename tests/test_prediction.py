"""The rating model predicts every cleaned title within [1, 10] and, on held-out titles, does
better than always predicting the mean training rating."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.plans.cleaning import clean_titles
from marquee.plans.prediction import rating_prediction


def test_rating_prediction_law(spark, small_dir):
    cat = Catalog.from_parquet(spark, small_dir)
    predicted = rating_prediction(cat)
    titles = clean_titles(cat.titles)
    assert predicted.count() == titles.count() == predicted.select("tconst").distinct().count()
    bounds = predicted.agg(F.min("predicted_rating"), F.max("predicted_rating")).first()
    assert 1.0 <= bounds[0] <= bounds[1] <= 10.0
    rated = cat.ratings.where(F.col("averageRating").isNotNull())
    mean = rated.where(~F.col("tconst").endswith("0")).agg(F.avg("averageRating")).first()[0]
    held = rated.where(F.col("tconst").endswith("0")).join(predicted, "tconst")
    scores = held.agg(
        F.sqrt(F.avg((F.col("predicted_rating") - F.col("averageRating")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("averageRating")) ** 2)).alias("mean"),
    ).first()
    assert scores.model < scores.mean
