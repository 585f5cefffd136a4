"""People whose names differ by a typing error, found without comparing pairs.

Two names are one replaced character apart exactly when leaving out the same
place gives the same rest, and one inserted character apart when leaving out a
place of the longer gives the shorter. So every name is indexed under itself and
under what is left without each of its characters; equal entries are links. An
entry holds a digest of its text, since the index has many times more entries than
there are names, and it is dealt out once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.functions.keys import name_key
from railspark.operators.graph import connected_components
from railspark.operators.ids import next_id
from railspark.operators.sequence import row_number_within
from railspark.schema import TABLES


def near_name_links(names: DataFrame) -> DataFrame:
    """``a, b``: links between rows of ``names (node, name, birth)``, all distinct
    and without NULLs, whose births are equal and whose names are one character
    apart. Names that differ in the same place are all linked to the first."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length("name"), F.lit(1)))
    rests = F.transform(places, lambda i: F.struct(i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.char_length("name"))).alias("rest")))
    itself = F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("rest")))
    entries = names.select("node", "birth", F.inline(F.concat(itself, rests)))
    digest = [F.xxhash64("birth", "rest").alias("d1"), F.xxhash64("rest", "birth").alias("d2")]  # 128 bits together
    index = entries.select("node", "place", *digest).repartition("d1")
    whole = F.max(F.when(F.col("place") == 0, F.col("node"))).over(Window.partitionBy("d1", "d2"))
    first = F.min("node").over(Window.partitionBy("d1", "d2", "place"))
    near = index.withColumn("first", first).withColumn("whole", whole).where("place > 0 AND (first != node OR whole IS NOT NULL)")
    return near.select(F.explode(F.array("first", "whole")).alias("a"), F.col("node").alias("b")).where("a != b").distinct()


def match_people(imports: DataFrame, passengers: DataFrame, key: Column | None = None) -> DataFrame:
    """``import_id, outcome, person_id, records`` for every row of ``imports``.

    Records of both tables belong to one person if their births are equal and
    their name keys are equal or one character apart, directly or by way of
    others. ``outcome`` is ``known`` if the person is among ``passengers``
    (``person_id`` is the smallest id there), ``new`` if not (the smallest
    import), or ``rejected`` without a name or birth. ``key`` gives the name keys
    of ``imports``, if not those of their names. Equal names are one node, so
    copies are never linked in pairs.
    """
    own = name_key("full_name")
    columns = [F.col("date_of_birth").alias("birth")]
    stored = passengers.select(own.alias("name"), *columns, F.col("passenger_id"), F.lit(None).cast("long").alias("import_id"))
    taken = imports.select((own if key is None else key).alias("name"), *columns, F.lit(None).cast("long").alias("passenger_id"), "import_id")
    usable = F.coalesce(F.trim("name") != "", F.lit(False)) & F.col("birth").isNotNull()
    node = F.unhex(F.md5(F.concat_ws(" ", F.col("birth").cast("string"), "name").cast("binary")))
    rows = stored.unionByName(taken).where(usable).withColumn("node", node)
    nodes = rows.groupBy("node", "name", "birth").agg(
        F.min("passenger_id").alias("known"), F.min("import_id").alias("first"), F.count(F.lit(1)).alias("records")
    )
    linked = connected_components(near_name_links(nodes.select("node", "name", "birth")), "a", "b").withColumnRenamed("component", "linked")
    people = nodes.join(linked, "node", "left").withColumn("person", F.coalesce("linked", "node"))
    each = people.groupBy("person").agg(F.min("known").alias("known"), F.min("first").alias("first"), F.sum("records").alias("records"))
    found = taken.where(usable).select("import_id", node.alias("node")).join(people.select("node", "person"), "node").join(each, "person")
    decided = found.select(
        "import_id", F.when(F.col("known").isNull(), "new").otherwise("known").alias("outcome"), F.coalesce("known", "first").alias("person_id"), "records"
    )
    nobody = F.lit(None).cast("long")
    rejected = taken.where(~usable).select("import_id", F.lit("rejected").alias("outcome"), nobody.alias("person_id"), nobody.alias("records"))
    return decided.unionByName(rejected)


def store_people(imports: DataFrame, passengers_path: str, path: str, key: Column | None = None) -> DataFrame:
    """Match ``imports`` with the passengers table stored at ``passengers_path`` and
    append each new person once, with the values of the first import and the next
    serial id. Decisions and rejected records are written under ``path``; the
    decisions are returned. Taking over the same records again adds nobody."""
    spark, columns = imports.sparkSession, TABLES["passengers"].fieldNames()
    stored = spark.read.schema(TABLES["passengers"]).parquet(passengers_path)
    match_people(imports, stored, key).write.parquet(f"{path}/decisions")
    decided = spark.read.parquet(f"{path}/decisions")
    imports.join(decided.where("outcome = 'rejected'"), "import_id", "left_semi").write.parquet(f"{path}/rejected")
    first = decided.where("outcome = 'new' AND import_id = person_id").select("import_id")
    new = row_number_within(imports.join(first, "import_id"), [], [F.col("import_id")], F.floor(F.col("import_id") / 100_000), out="number")
    numbered = new.withColumn("passenger_id", F.col("number") + F.lit(next_id(stored, "passenger_id") - 1)).select(*columns)
    numbered.write.mode("append").parquet(passengers_path)
    return decided
