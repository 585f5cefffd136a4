"""Small summaries of samples, from which percentiles of any span can be told.

Each series and hour keeps a KLL sketch of bounded size besides exact counts and
extremes. Sketches of several hours merge into one of the same accuracy, so the
samples themselves can be dropped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 2000  # the rank error is then about 0.2 % of the samples


def hourly_summaries(samples: DataFrame, series: Sequence[str]) -> DataFrame:
    """``series, hour, samples, lowest, highest, sketch`` of ``samples (series, ts, value)``."""
    return samples.groupBy(*series, F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour")).agg(
        F.count("value").alias("samples"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.kll_sketch_agg_double("value", ACCURACY).alias("sketch"),
    )


def summarise(summaries: DataFrame, by: Sequence[str | Column], quantiles: Mapping[str, float]) -> DataFrame:
    """``by, samples, lowest, highest`` and the named ``quantiles`` over all stored
    hours of each group, from their summaries alone."""
    merged = summaries.groupBy(*by).agg(
        F.sum("samples").alias("samples"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"),
        F.kll_merge_agg_double("sketch", ACCURACY).alias("sketch"),
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items()]
    return merged.select("*", *found).drop("sketch")
