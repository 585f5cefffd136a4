"""Judging URLs by a list of allowed and blocked hosts and paths.

A rule lists a host and the beginning of a path. A URL is looked up under every
key that could be listed for it: its host and all parent domains, each with the
beginnings of its path that have the length of some rule's path. A blocked Bloom
filter of the listed keys (all bits of a key lie in one block of 64 bytes, one
cache line) drops nearly all keys that are not listed; a hash join with the
list itself removes the false hits that remain.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8  # 64-bit words in a block
PROBES = 8  # bits of a key


def split_url(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path. Both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each 64-bit hash, and its mask over the words of that block."""
    h = hashes.astype(np.int64).view(np.uint64)
    block = (h >> np.uint64(32)) % np.uint64(blocks)
    mask = np.zeros((len(h), WORDS), np.uint64)
    rows, x = np.arange(len(h)), h
    for _ in range(PROBES):
        x = x * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)
        bit = x >> np.uint64(55)  # 0 to 511
        mask[rows, (bit >> np.uint64(6)).astype(np.int64)] |= np.uint64(1) << (bit & np.uint64(63))
    return block.astype(np.int64), mask


def bloom_filter(keys: DataFrame, bits_per_key: int = 16, max_bytes: int = 1 << 26) -> np.ndarray:
    """Blocks x words of the filter of ``keys (key)``, at most ``max_bytes`` long.

    The blocks are filled on the executors, and only the finished ones are
    gathered. A list too long for ``bits_per_key`` makes more false hits, no misses.
    """
    n = keys.count()
    blocks = int(min(max(1, n * bits_per_key // (64 * WORDS) + 1), max_bytes // (8 * WORDS)))

    def masks(batches):
        for batch in batches:
            block, mask = _bits(batch["h"].to_numpy(), blocks)
            yield pd.DataFrame({"block": block} | {f"w{i}": mask[:, i].view(np.int64) for i in range(WORDS)})

    words = ", ".join(f"w{i} long" for i in range(WORDS))
    filled = keys.select(F.xxhash64("key").alias("h")).mapInPandas(masks, f"block long, {words}")
    filled = filled.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS)]).toPandas()
    out = np.zeros((blocks, WORDS), np.uint64)
    out[filled["block"].to_numpy(np.int64)] = filled[[f"w{i}" for i in range(WORDS)]].to_numpy(np.int64).view(np.uint64)
    return out


def lookup_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every key under which a URL can be listed."""
    labels = F.split(host, r"\.")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    fitting = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(fitting, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    return F.array_distinct(keys)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: ``id_col, host, path, rule, verdict``.

    ``rules`` has ``host``, ``path`` (the beginning of the paths meant, such as
    ``/``) and ``verdict``. A rule fits its host and all subdomains; the longest
    that fits decides, and ``rule`` names it. Of rules listed twice the smallest
    verdict holds (``allow`` before ``block``). URLs that no rule fits get
    ``rule`` NULL and the verdict ``default``, as do NULL URLs and those without
    ``://``, whose host and path are empty. Rules without a host are ignored.
    Rows that repeat an id are judged one by one; other columns are not read.
    """
    spark = pages.sparkSession
    listed = (
        rules.where("host != '' AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy(F.concat("host", "path").alias("key"))
        .agg(F.min("verdict").alias("verdict"), F.min(F.length("path")).alias("size"))
    )
    lengths = sorted(r["size"] for r in listed.select("size").distinct().collect())  # no more than a URL's length
    bits = spark.sparkContext.broadcast(bloom_filter(listed))  # at most max_bytes

    @F.pandas_udf("array<boolean>")
    def possible(hashes: pd.Series) -> pd.Series:
        block, mask = _bits(np.concatenate([np.zeros(0, np.int64), *hashes]), len(bits.value))
        hit = ((bits.value[block] & mask) == mask).all(axis=1)
        return pd.Series(np.split(hit, np.cumsum(hashes.map(len))[:-1]))

    rows = pages.select(F.monotonically_increasing_id().alias("row"), pages[id_col].alias("id"), pages[url_col].alias("url"))
    host, path = split_url(F.col("url"))
    rows = rows.select("row", "id", host.alias("host"), path.alias("path"))
    keyed = rows.withColumn("keys", lookup_keys(F.col("host"), F.col("path"), lengths))
    keyed = keyed.withColumn("hit", possible(F.transform("keys", lambda k: F.xxhash64(k))))
    maybe = F.filter("keys", lambda _, i: F.get("hit", i))
    found = keyed.select("row", "id", "host", "path", F.explode_outer(maybe).alias("key")).join(
        listed.select("key", F.col("verdict").alias("says")), "key", "left"
    )
    best = F.max(F.when(F.col("says").isNotNull(), F.struct(F.length("key").alias("size"), "key", "says")))
    return found.groupBy("row", "id", "host", "path").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.says", F.lit(default)).alias("verdict"),
    )
