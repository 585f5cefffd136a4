"""Telling subscribers when ticket sales open on their run, from two streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railspark.streaming.sinks import append_once, batch_applied, keep_state, last_state, moment


def notify_of_sales(
    subscriptions: DataFrame, pricelistings: DataFrame, prices: DataFrame, target: str, checkpoint: str,
    patience: dt.timedelta = dt.timedelta(days=60), memory: dt.timedelta = dt.timedelta(days=365), parts: int = 8,
) -> StreamingQuery:
    """Append ``account_id, schedule_id, outcome, decided_at`` to ``target``, once
    per account and run.

    ``told``: sales opened when the account had asked, within ``patience``;
    ``decided_at`` is that moment. ``closed``: they did not, or had before; decided
    when the patience is over and both streams have gone on past that moment.
    Sales open with the first listing of any fare of the run. Both streams come in
    order of time; rows with NULLs don't count. The accounts of a run are dealt
    to ``parts`` parts, so a run that everybody waits for is spread over tasks.

    The opening of every run and who waits since when are kept from batch to batch
    (an opening has no account). An account that has been answered is only
    remembered for ``memory``, so that asking again gives no second notice. A
    restart repeats no notice.
    """
    spark = subscriptions.sparkSession
    asked = subscriptions.select("schedule_id", "account_id", F.col("created_at").alias("at")).dropna()
    runs = prices.select("price_id", "schedule_id").dropna()
    listed = pricelistings.dropna().join(runs, "price_id").select("schedule_id", F.lit(None).cast("long").alias("account_id"), F.col("listed_at").alias("at"))
    opening = F.col("account_id").isNull()

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_applied(spark, target, batch_id):
            return
        state, before = last_state(spark, target, ["asked", "listed"])
        newest = batch.agg(*[F.max(F.when(own, F.col("at"))).cast("string") for own in (~opening, opening)]).first()
        reached = [max(filter(None, both), default=None) for both in zip(before, newest, strict=True)]
        over = moment(min(reached) if all(reached) else None)
        rows = batch.withColumn("answered", F.lit(False))
        if state is not None:
            rows = rows.unionByName(state)
        first = rows.groupBy("schedule_id", "account_id").agg(F.min("at").alias("at"), F.max("answered").alias("answered"))
        opened = first.where(opening).select("schedule_id", F.col("at").alias("opened"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        waiting = first.where(~opening).withColumn("part", F.pmod(F.xxhash64("account_id"), F.lit(parts)).cast("int"))
        until = F.col("at") + F.lit(patience)
        outcome = F.when(F.col("answered"), None).when(F.col("opened").between(F.col("at"), until), "told").when(until < over, "closed")
        decided = waiting.join(opened, ["schedule_id", "part"], "left").withColumn("outcome", outcome)
        notices = decided.where("outcome IS NOT NULL").select(
            "account_id", "schedule_id", "outcome", F.when(F.col("outcome") == "told", F.col("opened")).otherwise(until).alias("decided_at")
        )
        append_once(notices, target, batch_id, ["account_id", "schedule_id"])
        known = decided.withColumn("answered", F.col("answered") | F.col("outcome").isNotNull()).select("schedule_id", "account_id", "at", "answered")
        known = known.where(~F.col("answered") | F.coalesce(until + F.lit(memory) > over, F.lit(True)))
        keep_state(known.unionByName(first.where(opening)), target, batch_id, dict(zip(("asked", "listed"), reached, strict=True)))

    return asked.unionByName(listed).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
