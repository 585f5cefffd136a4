"""Scanning texts for secrets with regular expressions behind a trigram index.

From each rule's expression follow trigrams that every match must contain, as
a Boolean query: any of several sets, each with all its trigrams. The posting
lists of these trigrams are written to the shared folder, intersected per set,
and only the documents left are searched with the expression itself. Rules
without mandatory trigrams search every document.

Main path: DataFrame functions only.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railspark.session import new_work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches count when ``group`` has ``least`` characters.
    ``base`` rules are those counted and listed apart."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    base: bool = False


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12, base=True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18, base=True),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16, base=True),
    Rule("private_key", r"PRIVATE KEY-----[A-Za-z0-9+/=\s]+", 0, 40),
    Rule("github", r"ghp_[A-Za-z0-9]+", 0, 40),
)


def _literals(pattern: str) -> list[str]:
    """The literal texts that a match can consist of, lower case, with a line
    feed wherever something else than a fixed character may stand."""
    constants = re._constants

    def walk(parts) -> list[str]:
        found = [""]
        for op, value in parts:
            if op is constants.LITERAL:
                choices = [chr(value).lower()]
            elif op is constants.SUBPATTERN:
                choices = walk(value[-1])
            elif op is constants.BRANCH:
                choices = [x for branch in value[1] for x in walk(branch)]
            elif op is constants.MAX_REPEAT and value[:2] == (0, 1):
                choices = ["", *walk(value[2])]
            else:
                choices = ["\n"]
            found = [a + b for a in found for b in dict.fromkeys(choices)]
        return found

    return walk(re._parser.parse(pattern))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which a text with a match holds at least one whole.

    Of each run of fixed characters every third trigram and the last are taken,
    which cover it. An empty list means that some match needs no trigram.
    """
    query = []
    for text in _literals(pattern):
        runs = [r for r in text.split("\n") if len(r) >= 3]
        query.append(frozenset(r[i : i + 3] for r in runs for i in [*range(0, len(r) - 2, 3), len(r) - 3]))
    return [] if frozenset() in query else list(dict.fromkeys(query))


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """The posting lists of ``trigrams``: ``trigram, id`` sorted by trigram in
    every file, so that a query skips the row groups of other trigrams."""
    spark = docs.sparkSession
    lowered = docs.select(docs[id_col].alias("id"), F.lower(docs[text_col]).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    path = new_work_dir(spark, "trigram-postings")
    lowered.select("id", F.explode(held).alias("trigram")).sortWithinPartitions("trigram").write.parquet(path)
    return spark.read.parquet(path)


def candidates(docs: DataFrame, rules: Sequence[Rule], id_col: str, text_col: str) -> DataFrame:
    """``id, kinds``: the rules with mandatory trigrams that each document may match."""
    clauses = [(r.kind, n, t, len(c)) for r in rules for n, c in enumerate(trigram_query(r.pattern)) for t in sorted(c)]
    if not clauses:
        return docs.select(docs[id_col].alias("id"), F.array().cast("array<string>").alias("kinds")).limit(0)
    wanted = docs.sparkSession.createDataFrame(clauses, "kind string, clause int, trigram string, size int")
    postings = trigram_postings(docs, sorted({c[2] for c in clauses}), id_col, text_col).distinct()
    return (
        postings.join(F.broadcast(wanted), "trigram")  # as long as the rules
        .groupBy("id", "kind", "clause", "size")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n = size")
        .groupBy("id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once. An expression named inside a
    lambda would be worked out again for every element."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(lengths: Column) -> Column:
    """The sum of all earlier elements, for each element.

    Sums are formed per block first, so that a text with very many matches does
    not take the square of their number.
    """
    block = 128

    def total(array: Column) -> Column:
        return F.aggregate(array, F.lit(0).cast("long"), lambda a, x: a + x)

    def each(before: Column) -> Column:
        return F.transform(
            lengths,
            lambda _, i: F.get(before, F.floor(i / block).cast("int"))
            + total(F.slice(lengths, (F.floor(i / block) * block + 1).cast("int"), i % block)),
        )

    numbers = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    blocks = F.transform(numbers, lambda b: total(F.slice(lengths, b * block + 1, block)))
    return _with(blocks, lambda sums: _with(F.transform(sums, lambda _, b: total(F.slice(sums, 1, b))), each))


def _spans(text: Column, rule: Rule, number: int) -> Column:
    """``struct(start, kind, end)`` of every match of ``rule``, in code points."""

    def lengths(group: int) -> Column:
        return F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)), lambda m: F.length(m).cast("long"))

    def placed(parts: Column) -> Column:
        both = F.transform(parts, lambda p: p["gap"] + F.coalesce(p["match"], F.lit(0)))
        zipped = _with(both, lambda sums: F.arrays_zip(_running(sums).alias("before"), parts.alias("part")))
        return F.transform(
            F.filter(zipped, lambda z: z["part"]["kept"] >= rule.least),
            lambda z: F.struct(
                (z["before"] + z["part"]["gap"]).alias("start"), F.lit(number).alias("kind"),
                (z["before"] + z["part"]["gap"] + z["part"]["match"]).alias("end"),
            ),
        )

    gaps = F.transform(F.split(text, rule.pattern, -1), lambda g: F.length(g).cast("long"))
    return _with(F.arrays_zip(gaps.alias("gap"), lengths(0).alias("match"), lengths(rule.group).alias("kept")), placed)


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_<kind>`` for each base rule,
    ``base_spans`` and ``spans``.

    Spans are ``kind:start:end`` in code points, end exclusive, sorted by start
    and then by the order of ``rules``, comma-joined ('' for none). Matches of
    one rule are the leftmost that do not overlap. NULL texts count as empty.
    Rows that repeat an id share their candidates and are searched one by one.
    Other columns are not read.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    # Stored, so that the planner knows its size and, while it is small, leaves the texts where they are.
    path = new_work_dir(docs.sparkSession, "secret-candidates")
    candidates(docs, indexed, id_col, text_col).withColumnRenamed("id", "may_id").write.parquet(path)
    may = docs.sparkSession.read.parquet(path)
    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    joined = texts.join(may, texts["id"].eqNullSafe(may["may_id"]), "left")
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    found = joined.select(
        "id",
        *[
            (F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)).otherwise(none) if r in indexed else _spans(F.col("text"), r, i)).alias(f"s{i}")
            for i, r in enumerate(rules)
        ],
    )
    kinds = F.array(*[F.lit(r.kind) for r in rules])

    def listed(numbers) -> Column:
        spans = F.array_sort(F.concat(*[F.col(f"s{i}") for i in numbers]))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    base = [i for i, r in enumerate(rules) if r.base]
    return found.select(
        F.col("id").alias(id_col),
        *[F.size(f"s{i}").cast("long").alias(f"n_{rules[i].kind}") for i in base],
        listed(base).alias("base_spans"),
        listed(range(len(rules))).alias("spans"),
    )
