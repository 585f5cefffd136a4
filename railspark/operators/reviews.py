"""Train reviews: ratings per train and the best trains of each type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def train_ratings(reviews: DataFrame, trains: DataFrame, k: int = 3) -> DataFrame:
    """Per reviewed train: review count, mean stars and a 1..5 star histogram,
    keeping the trains whose dense rank within their type (by mean stars,
    then review count, both descending) is at most ``k``.

    ``reviews`` holds ``review_id, train_id, stars``. The ranking window runs
    over one row per train, partitioned by train type.
    """
    per_train = reviews.where(F.col("train_id").isNotNull()).groupBy("train_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("mean_stars"),
        *[F.count_if(F.coalesce(F.col("stars") == s, F.lit(False))).alias(f"stars_{s}")
          for s in range(1, 6)],
    )
    typed = per_train.join(trains.select("train_id", "type_id"), "train_id", "left")
    w = Window.partitionBy("type_id").orderBy(F.col("mean_stars").desc_nulls_last(),
                                              F.col("reviews").desc())
    ranked = typed.withColumn("type_rank", F.dense_rank().over(w))
    return ranked.where(F.col("type_rank") <= k).select(
        "train_id", "type_id", "reviews", "mean_stars",
        *[f"stars_{s}" for s in range(1, 6)], "type_rank",
    )
