"""Backups that store only changed ranges, bucketed tables and text deliveries, on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railspark.operators import deliveries, summaries
from railspark.plans import reports, storage
from railspark.sources import increments, layout
from tests.compare import assert_same_rows

SCHEMA = "id long, a string, b string"


@pytest.mark.parametrize("name", ["booking_pace", "backup_increments", "build_ticket_facts"])
def test_against_sql(spark, root, con, name):
    plans = reports if name == "booking_pace" else storage
    assert assert_same_rows(getattr(plans, name)(spark, root), con, getattr(plans, f"{name.upper()}_SQL")) > 0


def test_every_snapshot_can_be_restored(spark, tmp_path):
    """Five nights of inserts, updates and a delete; a value moves from one column to its NULL neighbour."""
    draw, root = random.Random(9), str(tmp_path)
    table = {i: ("x", None) for i in range(0, 1000, 7)}
    nights = {}
    for night in range(1, 6):
        touched = set()
        if night > 1:
            for i in draw.sample(sorted(table), 3):
                table[i] = (None, "x") if table[i] == ("x", None) else ("x", None)
                touched.add(i // 100)
        if night == 3:
            table[2000] = ("new", None)
            touched.add(20)
        rows = [(i, *v) for i, v in table.items() if night != 4 or i // 100 in touched]
        stored = increments.back_up(spark, spark.createDataFrame(rows, SCHEMA), root, f"2025-01-0{night} 03:00:00", "id", partial=night == 4)
        assert {r.key_range for r in stored.collect()} == (touched if night > 1 else set(range(10)))
        nights[night] = dict(table)
    for night, content in nights.items():
        restored = increments.restore(spark, root, f"db_backup_2025-01-0{night}_03-00-00").collect()
        assert {r.id: (r.a, r.b) for r in restored} == content and len(restored) == len(content)
    with pytest.raises(ValueError):
        increments.back_up(spark, spark.createDataFrame([], SCHEMA), root, "2025-01-05 03:00:00", "id")


def test_snapshots_that_are_still_needed_stay(spark, tmp_path):
    root, first, second = str(tmp_path), [(1, "x", "y"), (150, "x", "y")], [(1, "z", "y"), (150, "z", "y")]
    for day, rows in enumerate((first, second, [second[0], (150, "w", "y")]), 1):
        increments.back_up(spark, spark.createDataFrame(rows, SCHEMA), root, f"2025-01-0{day} 03:00:00", "id")
    name = "db_backup_2025-01-0{}_03-00-00".format
    assert increments.unneeded(spark, root, keep=1) == [name(1)]  # the second stores a range of the third
    assert increments.unneeded(spark, root, keep=3) == []


def test_bucketed_tables_join_where_they_lie(spark, tmp_path):
    tables = []
    for name in ("left", "right"):
        rows = spark.range(1000).select((F.col("id") % 300).alias("k"), F.col("id").alias(name))
        tables.append(layout.write_bucketed(rows, "k", 4, str(tmp_path / name), f"bucketed_{name}_{os.getpid()}"))
    joined = tables[0].hint("merge").join(tables[1], "k")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == sum((3 + (k < 100)) ** 2 for k in range(300))


def test_text_is_not_guessed(spark):
    schema = StructType.fromDDL("n bigint, t timestamp_ntz, d date, i int")
    rows = [
        (" 12 ", "2025-02-28 23:59", "2024-02-29", "+7"), ("+5", " 2025-02-29 10:00", "2025-02-29", "3000000000"), ("1.0", "01.02.2025 10:00", "", " "),
        ("9223372036854775808", "2025-01-01 24:00", None, "-1"), ("٣", "2025-1-1 10:00", "2025-01-01x", "1e3"), ("\t1", "2025-01-01 10:00:00", None, None),
    ]
    df = spark.createDataFrame([(i, *r, "kept") for i, r in enumerate(rows)], "row int, n string, t string, d string, i string, other string")
    found = deliveries.read_delivery(df, schema).orderBy("row").collect()
    assert [r.misfits for r in found] == [[], ["t", "d", "i"], ["n", "t"], ["n", "t"], ["n", "t", "d", "i"], ["n", "t"]]
    assert [r.n for r in found] == [12, 5, None, None, None, None] and found[0].i == 7 and found[0].other == "kept"
    aside = {(r.row, r.column_name): r.delivered for r in deliveries.misfit_values(df, schema, "row").collect()}
    assert len(aside) == 13 and aside[1, "t"] == " 2025-02-29 10:00"


def test_percentiles_of_any_span(spark):
    """Two days of 40,000 made-up samples, told from hourly sketches."""
    draw = np.random.default_rng(1)
    values = np.round(draw.lognormal(3, 2, 40_000), 3)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i long, value double").select(
        F.lit("m").alias("metric"), F.timestamp_add("SECOND", (F.col("i") * 4).cast("int"), F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).alias("ts"), "value"
    )
    stored = summaries.hourly_summaries(df, ["metric"]).cache()
    assert stored.agg(F.max(F.length("sketch"))).first()[0] < 60_000
    for until, own in (("2025-01-03", values), ("2025-01-01 05:00:00", values[:4500])):
        span = stored.where(F.col("hour") < F.lit(until).cast("timestamp_ntz"))
        row = summaries.summarise(span, ["metric"], {"p50": 0.5, "p99": 0.99}).first()
        own = np.sort(own)
        assert (row.samples, row.lowest, row.highest) == (len(own), own[0], own[-1])
        for name, q in (("p50", 0.5), ("p99", 0.99)):
            low, high = np.searchsorted(own, row[name], "left") + 1, np.searchsorted(own, row[name], "right")
            wanted, slack = np.ceil(q * len(own)), np.ceil(0.01 * len(own))
            assert low - slack <= wanted <= high + slack
