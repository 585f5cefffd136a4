"""Reservations that expire when they are neither paid nor given up in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railspark.schema import EXPIRED, RESERVED, TABLES
from railspark.streaming.sinks import append_once, batch_applied, keep_state, last_state, moment

BOOKING_COLUMNS = TABLES["bookings"].fieldNames()


def expire_reservations(
    changes: DataFrame, target: str, checkpoint: str, hold: dt.timedelta = dt.timedelta(days=7), memory: dt.timedelta = dt.timedelta(days=90)
) -> StreamingQuery:
    """Append to ``target`` a booking version with status 5 (expired) for every
    reservation of the stream ``changes`` that isn't settled within ``hold``.

    A reservation starts when a booking becomes reserved and is settled by the
    next version with another status, that of the last moment included. The
    versions written carry ``reserved_at`` and ``reserved_schedule_id``, moment
    and run of the start. Changes must come in order of ``changed_at``; a
    reservation expires as soon as the feed has reached its last moment, whether
    or not its booking changes again.

    The newest version of every reserved booking is kept from batch to batch.
    Once it has expired, only its being reserved still counts: a later version
    with the same status starts no new reservation. That is forgotten when the
    booking changes its status, or after ``memory``. A restart neither repeats
    nor loses an expiry.
    """
    spark = changes.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch_applied(spark, target, batch_id):
            return
        state, (before,) = last_state(spark, target, ["reached"])
        new = batch.select(*BOOKING_COLUMNS)
        if before is not None:
            new = new.where(F.col("changed_at") >= moment(before))
        newest = new.agg(F.max("changed_at").cast("string")).first()[0]
        reached = newest or before
        nothing = F.lit(None)
        rows = new.withColumn("reserved_at", nothing.cast("timestamp_ntz")).withColumn("reserved_schedule_id", nothing.cast("long"))
        if state is not None:
            rows = rows.unionByName(state)
        copies = Window.partitionBy("booking_id", "changed_at").orderBy(F.col("reserved_at").desc_nulls_last())
        versions = Window.partitionBy("booking_id").orderBy("changed_at")
        once = rows.repartition("booking_id").withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy")
        reserved = F.coalesce(F.col("status_id") == RESERVED, F.lit(False))
        start = F.when(F.col("reserved_at").isNotNull(), F.struct("reserved_at", "reserved_schedule_id")).when(
            reserved & ~F.coalesce(F.lag(reserved).over(versions), F.lit(False)), F.struct(F.col("changed_at").alias("reserved_at"), F.col("schedule_id").alias("reserved_schedule_id"))
        )
        told = (
            once.withColumn("start", start)
            .withColumn("start", F.last("start", ignorenulls=True).over(versions))
            .withColumn("next_at", F.lead("changed_at").over(versions))
            .where(reserved)
            .select(*BOOKING_COLUMNS, "next_at", F.col("start.reserved_at"), F.col("start.reserved_schedule_id"))
            .withColumn("due", F.col("reserved_at") + F.lit(hold))
        )
        expired = told.where((F.col("changed_at") <= F.col("due")) & F.coalesce(F.col("next_at") > F.col("due"), F.col("due") <= moment(reached)))
        if before is not None:
            expired = expired.where(F.col("due") > moment(before))
        written = expired.withColumn("status_id", F.lit(EXPIRED)).withColumn("changed_at", F.col("due")).drop("due", "next_at")
        append_once(written, target, batch_id, ["booking_id", "reserved_at"])
        waiting = told.where(F.col("next_at").isNull() & (F.col("due") + F.lit(memory) > moment(reached))).drop("due", "next_at")
        keep_state(waiting, target, batch_id, {"reached": reached})

    return changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
