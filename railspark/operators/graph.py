"""Connected components of an undirected graph of any size.

Alternating star contraction: in every round each node first points its larger
neighbours at the smallest node it knows, then its smaller ones. Paths shrink
by a constant factor a round, so a chain of a thousand links takes about ten
rounds, not a thousand. Edges never outnumber those given, and each round is
checkpointed to the shared folder, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """``edges (_u, _v)`` with ``_m``, the smallest of ``_u`` and its neighbours.

    The join key is a hash of the node, so that both sides are shuffled by the
    join itself and adaptive execution can split the rows of a busy node.
    """
    smallest = edges.groupBy("_u").agg(F.min("_v").alias("_m")).select(
        F.xxhash64("_u").alias("_k"), F.col("_u").alias("_w"), F.least("_u", "_m").alias("_m")
    )
    keyed = edges.withColumn("_k", F.xxhash64("_u"))
    return keyed.join(smallest, (keyed["_k"] == smallest["_k"]) & (keyed["_u"] == smallest["_w"])).select(
        "_u", "_v", "_m"
    )


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that an edge ``a - b`` names.

    ``component`` is the smallest node reachable. Edges with a NULL end are
    ignored; a node linked only to itself is its own component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(a).alias("_a"), F.col(b).alias("_b")).dropna()
    nodes = pairs.where("_a = _b").select(F.col("_a").alias("node")).distinct()
    links = (
        pairs.where("_a != _b")
        .select(F.greatest("_a", "_b").alias("_u"), F.least("_a", "_b").alias("_v"))
        .distinct()
        .checkpoint()
    )
    while not _is_stars(links):
        both = links.unionByName(links.select(F.col("_v").alias("_u"), F.col("_u").alias("_v")))
        large = _to_smallest(both).where("_v > _u").select(F.col("_v").alias("_u"), F.col("_m").alias("_v")).distinct()
        small = _to_smallest(large)
        links = (
            small.where("_v != _m")
            .select(F.col("_v").alias("_u"), F.col("_m").alias("_v"))
            .unionByName(small.select("_u", F.col("_m").alias("_v")))
            .distinct()
            .checkpoint()
        )
    linked = links.select(F.col("_u").alias("node"), F.col("_v").alias("component")).unionByName(
        links.select(F.col("_v").alias("node"), F.col("_v").alias("component")).distinct()
    )
    alone = nodes.join(linked, "node", "left_anti")
    return linked.unionByName(alone.withColumn("component", F.col("node")))


def _is_stars(links: DataFrame) -> bool:
    """Whether every node points at one smallest node, which points nowhere."""
    ends = links.select(F.col("_u").alias("n"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("_v").alias("n"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    per_node = ends.groupBy("n").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return per_node.where("out > 1 OR (out > 0 AND into > 0)").isEmpty()
