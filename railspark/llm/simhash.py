"""Near duplicates by SimHash fingerprints, found by pigeonring filtering.

A fingerprint is cut into a ring of ``segments``. If two fingerprints differ in
at most d bits, there is a segment from which every chain of l consecutive
segments differs in at most l * d / segments bits. While that budget is below
one bit the chain must be identical, which is an equi-join on its bits; the
longer chains are then checked one after the other, and only pairs that pass
are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.operators.graph import connected_components
from railspark.session import ensure_checkpoint_dir

BITS = 64
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text over all its shingles of ``shingle`` words, as a signed
    64-bit number: a bit is 1 if it is set in over half of their hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, CHUNK):
        own = words[i : i + CHUNK + shingle - 1]
        parts = zip(*[own[k:] for k in range(shingle)], strict=False) if len(words) >= shingle else [words]
        digests = b"".join([xxhash.xxh64_digest(x, 42) for x in map(b" ".join, parts)])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, text_hash, fingerprint`` of every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_hash"), prints], ["id", "text_hash", "fingerprint"])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("text_hash"))
    return rows.mapInArrow(hashed, f"id {dict(rows.dtypes)['id']}, text_hash long, fingerprint long")


def _part(value: Column, start: int, length: int) -> Column:
    """``length`` bits of the ring from bit ``start`` on, the others zero."""
    mask = sum(1 << ((start + i) % BITS) for i in range(length))
    return value.bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def near_links(prints: DataFrame, distance: int = 2, segments: int = 5, bucket_limit: int = 1000) -> DataFrame:
    """``a, b``: links between fingerprints of ``prints (fingerprint)``, all distinct.

    Every link joins two that differ in at most ``distance`` bits, and any two
    such fingerprints are connected, directly or by way of other links. More
    ``segments`` make the joined chains longer and more numerous, for larger
    collections. Where more than ``bucket_limit`` fingerprints share a chain,
    they are not compared pair by pair (see :func:`_by_midpoint`).
    """
    edges = [BITS * i // segments for i in range(segments + 1)]
    size = [b - a for a, b in pairwise(edges)]
    budget = [chain * distance // segments for chain in range(segments + 1)]
    equal = max(chain for chain in range(segments + 1) if budget[chain] == 0)
    if not equal:
        raise ValueError("segments must outnumber the distance")

    def bits(chain: int, start: int) -> int:
        return sum(size[(start + i) % segments] for i in range(chain))

    keys = F.array(*[
        F.struct(F.lit(i).alias("at"), _part(F.col("fingerprint"), edges[i], bits(equal, i)).alias("bits")) for i in range(segments)
    ])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    if distance == 2:
        crowded = keyed.groupBy("at", "bits").count().where(F.col("count") > bucket_limit).drop("count").checkpoint()
        crowd = keyed.join(crowded, ["at", "bits"], "left_semi").select("fingerprint").distinct()
        keyed = keyed.join(crowded, ["at", "bits"], "left_anti")
    a, b = (keyed.select("at", "bits", F.col("fingerprint").alias(x)) for x in "ab")
    pairs = a.join(b, ["at", "bits"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    for chain in range(equal + 1, segments):
        within = F.lit(False)
        for i in range(segments):
            within |= (F.col("at") == i) & (F.bit_count(_part(differ, edges[i], bits(chain, i))) <= budget[chain])
        pairs = pairs.where(within)
    pairs = pairs.where(F.bit_count(differ) <= distance).select("a", "b")
    return pairs.unionByName(_by_midpoint(crowd)) if distance == 2 else pairs


def _by_midpoint(prints: DataFrame) -> DataFrame:
    """Links for a distance of 2 without comparing pairs: two fingerprints are
    that near exactly when some number differs from each in at most one bit.
    All around such a number are linked to the smallest of them."""
    ones = [0, *[1 << i for i in range(BITS - 1)], -(1 << (BITS - 1))]
    around = F.transform(F.array(*[F.lit(x).cast("long") for x in ones]), lambda x: F.col("fingerprint").bitwiseXOR(x))
    near = prints.select("fingerprint", F.explode(around).alias("middle"))
    first = near.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(first, "middle").where("a != fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle: int, distance: int, segments: int) -> tuple[DataFrame, DataFrame]:
    """The rows with their fingerprints, and ``print, component``: the group of each fingerprint."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    prints = rows.select("fingerprint").distinct().checkpoint()
    linked = connected_components(near_links(prints, distance, segments), "a", "b")
    groups = prints.join(linked, prints["fingerprint"] == linked["node"], "left")
    return rows, groups.select(F.col("fingerprint").alias("print"), F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2, segments: int = 5
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, fingerprint, component_id``.

    Fingerprints of at most ``distance`` differing bits are linked;
    ``component_id`` is the smallest id that links lead to, the row's own
    included. Words are what stands between white space, with A-Z in lower
    case; a text of fewer words than ``shingle`` is one shingle, and a NULL,
    empty or blank text has fingerprint 0. Copies share a fingerprint and are
    never paired. A component of rows without ids has ``component_id`` NULL.
    Other columns are not read.
    """
    rows, groups = _grouped(docs, id_col, text_col, shingle, distance, segments)
    first = rows.groupBy("fingerprint").agg(F.min("id").alias("id"))
    named = first.join(groups, first["fingerprint"] == groups["print"]).select("print", "component", "id").checkpoint()
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("print", "component_id").checkpoint()
    return rows.join(named, rows["fingerprint"] == named["print"]).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 2, segments: int = 5
) -> DataFrame:
    """One row of each group that :func:`near_duplicates` finds, with all
    columns: the one with the smallest id (NULL last). Of rows equal in id and
    text any one stays."""
    rows, groups = _grouped(docs, id_col, text_col, shingle, distance, segments)
    each = rows.groupBy("fingerprint", "id", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    each = each.join(groups, each["fingerprint"] == groups["print"]).select("component", "id", "text_hash", "n").checkpoint()
    first = each.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "text_hash")).alias("first")).select("component", "first.*")
    gone = each.alias("e").join(first.alias("f"), "component").where("NOT (e.id <=> f.id AND e.text_hash = f.text_hash)")
    gone = gone.select(F.col("e.id").alias("gone_id"), F.col("e.text_hash").alias("gone_hash"))
    own_hash = F.xxhash64(docs[text_col])
    kept = docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]) & (own_hash == gone["gone_hash"]), "left_anti")
    return kept if each.where("n > 1").isEmpty() else kept.dropDuplicates([id_col, text_col])
