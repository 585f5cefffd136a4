"""Repairing the turns of conversations at the least cost.

A well-formed conversation is empty, or an optional system turn followed by user
and assistant turns in pairs. Turns are kept, deleted or given another role, and
missing ones are inserted; each edit has a cost. The cheapest repair is a
lightest derivation: an item says that from some turn on, in some state, the rest
can be repaired with certain edits; it follows from the item behind it and one
edit. Items leave an agenda from the lightest on, and each is final then, since
no deduction makes an item lighter than what it follows from.

Long conversations are cut into parts of bounded length. Each part gives the
lightest repair for every state before and after it, and these are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 512

# What may follow: state, initial of the next role, state behind it. States are
# named by the last role; "-" is the start.
STEPS = (("-", "s", "s"), ("-", "u", "u"), ("s", "u", "u"), ("u", "a", "a"), ("a", "u", "u"))
STATES = "-sua"
FINAL = "-a"

# Edits in the order that settles ties; the letter also says which role results.
DELETE, INSERT, KEEP, REROLE = "D", {"u": "I", "a": "J"}, "K", {"u": "R", "a": "S"}
COST = {DELETE: 2, "I": 5, "J": 5, KEEP: 0, "R": 1, "S": 1}
LEFT_TRUNCATED = 5
ROLES = {"I": "user", "J": "assistant", "R": "user", "S": "assistant"}

Repair = tuple[int, str]


@lru_cache(maxsize=None)  # 16 kinds of turns at most
def _edits(turn: str) -> tuple[tuple[str, str, int, str], ...]:
    """``before, after, cost, letter`` of each edit of a turn, given by the
    initial of its role (``-`` if no conversation has such) and its fault
    (``b``\\ lank, ``d``\\ uplicate, ``t``\\ runcated or ``-``)."""
    initial, fault = turn
    found = [(state, state, COST[DELETE], DELETE) for state in STATES]
    if fault not in "bd":
        more = LEFT_TRUNCATED if fault == "t" else 0
        found += [(a, b, COST[KEEP] + more, KEEP) for a, role, b in STEPS if role == initial]
        found += [(a, b, COST[REROLE[role]] + more, REROLE[role]) for a, role, b in STEPS if role in REROLE]
    return tuple(found)


@lru_cache(maxsize=1 << 16)
def lightest_repairs(turns: str) -> dict[tuple[str, str], Repair]:
    """``(before, after): (cost, edits)`` for a run of turns, two letters each.

    Items are compared by cost, then turns covered, then edits. An edit adds cost
    or a covered turn and puts its letter in front, so deductions are superior
    (nothing gets lighter) and monotone (the lighter of two stays the lighter).
    """
    kinds = [turns[i : i + 2] for i in range(0, len(turns), 2)]
    best = {}
    for after in STATES:
        agenda, final = [(0, 0, "", after)], set()
        while agenda:
            cost, covered, edits, state = heappop(agenda)
            if (covered, state) in final:
                continue
            final.add((covered, state))
            if covered == len(kinds):
                best[state, after] = (cost, edits)
            else:
                for a, b, more, letter in _edits(kinds[-1 - covered]):
                    if b == state:
                        heappush(agenda, (cost + more, covered + 1, letter + edits, a))
            for a, role, b in STEPS:
                if b == state and role in INSERT:
                    heappush(agenda, (cost + COST[INSERT[role]], covered, INSERT[role] + edits, a))
    return best


def _joined(parts: list[dict[tuple[str, str], Repair]]) -> Repair:
    """The lightest repair of parts in a row. Neither of two equally expensive
    repairs of the same turns begins with the other, so ties stay settled."""
    while len(parts) > 1:
        longer = []
        for pair in batched(parts, 2):
            best = pair[0]
            if len(pair) == 2:
                ways = [((a, c), (x[0] + y[0], x[1] + y[1])) for ((a, b), x), ((m, c), y) in product(pair[0].items(), pair[1].items()) if b == m]
                best = {}
                for ends, repair in ways:
                    best[ends] = min(best.get(ends, repair), repair)
            longer.append(best)
        parts = longer
    return min(parts[0]["-", end] for end in FINAL if ("-", end) in parts[0])


PART_REPAIRS = "array<struct<before:string,after:string,cost:bigint,edits:string>>"
WHOLE_REPAIR = "struct<cost:bigint,edits:array<string>,illegal:bigint>"


def _part_repairs(turns):
    return [(*ends, *repair) for ends, repair in lightest_repairs(turns).items()]


def _whole_repair(turns, repairs):
    """The edits of each part, their cost, and how many neighbours don't fit."""
    cost, edits = _joined([{(r["before"], r["after"]): (r["cost"], r["edits"]) for r in part} for part in repairs])
    each = re.findall("[IJ]*[DKRS]|[IJ]+$", edits)
    parts, at = [], 0
    for part in turns:
        parts.append("".join(each[at : at + len(part) // 2]))
        at += len(part) // 2
    parts[-1] += "".join(each[at:])
    roles = "".join(turns)[::2]
    return cost, parts, sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(roles, roles[1:], strict=False)))


def _placed(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns with their place: ``stretch`` of turn numbers, ``part``, ``place``."""
    rows = turns.select(
        F.struct(turns[conv_col].alias("id")).alias("conv"), turns[turn_col].cast("long").alias("turn"),
        F.coalesce(turns[role_col], F.lit(" ")).alias("role"), F.coalesce(turns[text_col], F.lit(" ")).alias("text"),
    )
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256))).withColumn("stretch", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62))))
    inside = Window.partitionBy("conv", "stretch").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    rows = rows.withColumn("place", F.row_number().over(inside)).withColumn("new_turn", ~F.col("turn").eqNullSafe(F.lag("turn").over(inside)))
    return rows.withColumn("part", F.floor((F.col("place") - 1) / PART))


def _last_sign() -> Column:
    return F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+$", ""), -1, 1)


def plan_repairs(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_col, gaps, blank, duplicate, truncated,
    illegal, cost, audit`` and ``parts``, the edits for :func:`apply_repairs`.

    Turns come in order of their number, NULL first, then role, then a digest of
    the text. The first fault of a turn counts: it is blank; an earlier one has
    the same role and text; its last sign is none of ``.!?``. Blank and repeated
    turns must be deleted, truncated ones cost 5 if they stay. ``illegal`` counts
    neighbours whose roles may not follow each other, ``gaps`` the numbers
    missing between the first and the last turn. ``audit`` has a letter per edit:
    Keep (0), Rerole (1), Delete (2), Insert (5); of equally cheap repairs it is
    the first in the alphabet. NULL roles and texts count as one space; NULL ids
    form one conversation. Other columns are not read.
    """
    rows = _placed(turns, conv_col, turn_col, role_col, text_col)
    sign = _last_sign()
    at = F.struct("stretch", "place")
    slim = rows.select("conv", "stretch", "part", "place", "turn", "new_turn", "role", "digest", (sign == "").alias("blank"), (~sign.isin(*".!?")).alias("open"))
    seen = slim.groupBy("conv", "role", "digest").agg(F.min(at).alias("first"))
    initial = F.substring("role", 1, 1)
    kind = F.concat(
        F.when(initial.isin(*"sua"), initial).otherwise("-"),
        F.when(F.col("blank"), "b").when(at > F.col("first"), "d").when(F.col("open"), "t").otherwise("-"),
    )
    known = slim.join(seen, ["conv", "role", "digest"]).withColumn("kind", kind)
    counts = {"blank": "b", "duplicate": "d", "truncated": "t"}
    parts = known.groupBy("conv", "stretch", "part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "kind"))), lambda x: x["kind"]), "").alias("turns"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_if(F.col("new_turn") & F.col("turn").isNotNull()).alias("numbers"),
        *[F.count_if(F.endswith("kind", F.lit(x))).alias(name) for name, x in counts.items()],
    )
    parts = parts.withColumn("repairs", F.udf(_part_repairs, PART_REPAIRS, useArrow=True)("turns"))
    whole = parts.groupBy("conv").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "part", "turns", "repairs"))).alias("parts"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"), *[F.sum(name).alias(name) for name in counts],
    )
    solved = whole.withColumn("repair", F.udf(_whole_repair, WHOLE_REPAIR, useArrow=True)("parts.turns", "parts.repairs"))
    return solved.select(
        F.col("conv.id").alias(conv_col), "gaps", *counts, "repair.illegal", "repair.cost",
        F.translate(F.array_join("repair.edits", ""), "JS", "IR").alias("audit"),
        F.arrays_zip(F.col("parts.stretch").alias("stretch"), F.col("parts.part").alias("part"), F.col("repair.edits").alias("edits")).alias("parts"),
    )


def apply_repairs(
    turns: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The repaired turns: ``conv_col, place, role, text, edit``, in order of
    ``place`` within a conversation. ``plans`` comes from :func:`plan_repairs`
    for the same ``turns``. Inserted turns have an empty text."""
    rows = _placed(turns, conv_col, turn_col, role_col, text_col)
    edits = plans.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.explode("parts").alias("p")).groupBy("conv", "p.stretch").agg(
        F.map_from_entries(F.collect_list(F.struct("p.part", "p.edits"))).alias("edits")
    )
    own = rows.join(edits, ["conv", "stretch"])
    each = F.regexp_extract_all(F.element_at("edits", F.col("part")), F.lit("([IJ]*[DKRS](?:[IJ]+$)?)"), F.lit(1))
    letters = F.split(F.get(each, ((F.col("place") - 1) % PART).cast("int")), "")
    made = own.select("conv", "stretch", "place", "role", "text", F.posexplode(letters).alias("nth", "letter")).where("letter NOT IN ('D', '')")
    given = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = F.coalesce(F.element_at(given, F.col("letter")), F.col("role"))
    return made.select(
        F.col("conv.id").alias(conv_col), F.struct("stretch", "place", "nth").alias("place"), role.alias("role"),
        F.when(F.col("letter").isin("I", "J"), "").otherwise(F.col("text")).alias("text"), F.translate("letter", "JS", "IR").alias("edit"),
    )


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``conv_col, sha256``: a digest of each conversation of ``turns (conv_col,
    place, role, text)``, written as lines ``role:text``. Turns are read one
    after the other, so a long conversation never lies in memory as a whole."""
    rows = turns.select(F.struct(conv_col).alias("conv"), F.col(conv_col).alias("id"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "place").select("id", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, own, state, ids, found = None, None, None, [], []
        for batch in batches:
            id_type = batch.schema.field("id").type
            for conv, line in zip(batch.column("id").to_pylist(), batch.column("line"), strict=True):
                if state is None or conv != own:
                    if state is not None:
                        ids.append(own)
                        found.append(state.hexdigest())
                    own, state = conv, hashlib.sha256(line.as_py().encode())
                else:
                    state.update(b"\n" + line.as_py().encode())
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([*ids, own], id_type), pa.array([*found, state.hexdigest()])], ["id", "sha256"])

    return ordered.mapInArrow(digest, f"id {dict(ordered.dtypes)['id']}, sha256 string").withColumnRenamed("id", conv_col)
