"""Phrases whose words stand together far more often than chance would have it.

Every place where a word stands starts a suffix: that word and the next four of
its piece of text, as far as each two neighbours are frequent together, since a
phrase can't be more frequent than a pair inside it. Equal suffixes of a task are
counted there and then routed by their leading words, so that all places of a
phrase meet in one task. There the
suffixes are sorted by multikey three-way quicksort: the part equal to the pivot
holds one phrase, its size is the phrase's count, and parts smaller than the
count asked for are abandoned unsorted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railspark.llm.bits import BitTable, key_of
from railspark.session import new_work_dir

LONGEST = 5
HOT_SHARE = 1000  # a word is hot when it makes up over 1 / HOT_SHARE of all, so there are fewer than that
HELD = 500_000  # different suffixes, or rows to sort, that a task holds before it passes them on

_FOLDED = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else c + 32 if 65 <= c <= 90 else c for c in range(256))
_WORD = re.compile(rb"[^ \t]+")
_FACTOR = np.int64(0x1E3779B97F4A7C15)  # odd, so that the numbers of pairs spread over all 64 bits


def pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of each piece between ``. , ; : ! ?`` and line ends, A-Z in lower case."""
    for piece in (text or "").encode().translate(_FOLDED).split(b"\n"):
        if words := _WORD.findall(piece):
            yield words


class _Numbers(dict[bytes, int]):
    """The number of each word of a language that a table holds, 0 for others; remembers answers."""

    def __init__(self, lang: str, frequent: BitTable):
        self.prefix, self.frequent = lang.encode() + b" ", frequent

    def __missing__(self, word: bytes) -> int:
        key = key_of(self.prefix + word)
        number = self[word] = (key or 1) if word and key in self.frequent else 0
        return number

    def pairs(self, text: str | None) -> tuple[list[bytes], np.ndarray]:
        """The words of ``text``, with an empty one after each piece, and the number
        of every word and its successor, 0 where one of them isn't in the table."""
        words = [word for piece in pieces(text) for word in (*piece, b"")]
        if len(self) > HELD:
            self.clear()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        first, second = numbers[:-1], numbers[1:]
        return words, np.where((first != 0) & (second != 0), first * _FACTOR + second, 0)


def _counted_pairs(texts: DataFrame, frequent: BitTable) -> DataFrame:
    """``pair, n``: how often each task met two words of ``frequent`` side by side."""

    def rows(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a) for a in np.unique(np.concatenate(found), return_counts=True)], ["pair", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _Numbers] = {}
        found, size = [np.zeros(0, np.int64)], 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                if lang not in known:
                    known[lang] = _Numbers(lang, frequent)
                pairs = known[lang].pairs(text.as_py())[1]
                found.append(pairs[pairs != 0])
                size += len(found[-1])
                if size > 10 * HELD:
                    yield rows(found)
                    found, size = [], 0
        if found:
            yield rows(found)

    return texts.mapInArrow(count, "pair long, n long")


def _counted(
    texts: DataFrame, frequent: BitTable | None = None, together: BitTable | None = None, hot: frozenset[tuple[str, bytes]] = frozenset()
) -> DataFrame:
    """``lang, depth, suffix, n``: how often each task met each word or, given the
    tables of frequent words and pairs, each suffix made of such pairs. ``depth``
    is the number of leading words a suffix is routed by: two, or as many more as
    it takes to include one that isn't hot.
    """

    def depth(suffix: bytes, own: set[bytes]) -> int:
        words, leading = suffix.split(b" "), 2
        while leading < len(words) and own.issuperset(words[:leading]):
            leading += 1
        return leading

    def rows(lang: str, found: Counter[bytes]) -> pa.RecordBatch:
        own = {word for of, word in hot if of == lang}
        depths = np.ones(len(found), np.int32) if together is None else [depth(suffix, own) for suffix in found]
        arrays = [pa.array([lang] * len(found), pa.string()), pa.array(depths, pa.int32()), pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "depth", "suffix", "n"])

    def suffixes(text: str | None, numbers: _Numbers) -> Iterator[bytes]:
        words, pairs = numbers.pairs(text)
        often = (pairs != 0) & together.holds(pairs)
        for first, last in np.flatnonzero(np.diff(often, prepend=False, append=False)).reshape(-1, 2).tolist():
            for i in range(first, last):
                yield b" ".join(words[i : min(i + LONGEST, last + 1)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter[bytes]] = {}
        known: dict[str, _Numbers] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                found = held.setdefault(lang, Counter())
                if together is None:
                    for words in pieces(text.as_py()):
                        found.update(words)
                else:
                    if lang not in known:
                        known[lang] = _Numbers(lang, frequent)
                    found.update(suffixes(text.as_py(), known[lang]))
                if len(found) > HELD:
                    yield rows(lang, held.pop(lang))
        for lang, found in held.items():
            yield rows(lang, found)

    return texts.mapInArrow(count, "lang string, depth int, suffix string, n long")


def frequent_parts(codes: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """``row, length, count`` of every run of leading codes that rows of ``codes``
    with a total weight of at least ``least`` share; ``row`` is one of them.

    A row is a suffix, one code per word, ended by -1 when short. Multikey
    three-way quicksort: rows are parted into less, equal and greater by one
    code; only the equal part goes on to the next code.
    """
    waiting = [(np.arange(len(codes)), 0)]
    while waiting:
        rows, depth = waiting.pop()
        keys = codes[rows, depth]
        pivot = keys[len(keys) // 2]
        for part, equal in ((rows[keys < pivot], False), (rows[keys == pivot], True), (rows[keys > pivot], False)):
            count = int(weights[part].sum())
            if count < least or (equal and pivot < 0):
                continue
            if equal:
                yield int(part[0]), depth + 1, count
            if depth + equal < codes.shape[1]:
                waiting.append((part, depth + equal))


def _sorted_out(table: pa.Table, hot: frozenset[tuple[str, bytes]], least: int) -> pa.RecordBatch:
    """``lang, phrase, n`` of the frequent phrases of two words or more in a table
    of suffixes. Phrases of hot words alone lie in many tasks: whatever part of
    their count is here is returned, however small."""
    words = pc.split_pattern(table["suffix"].combine_chunks(), " ")
    coded, langs = words.flatten().dictionary_encode(), table["lang"].combine_chunks().dictionary_encode()
    lengths = np.diff(words.offsets.to_numpy())
    codes = np.full((len(words), LONGEST + 1), -1, np.int32)
    codes[:, 0] = langs.indices.to_numpy()
    codes[:, 1:][np.arange(LONGEST) < lengths[:, None]] = coded.indices.to_numpy()
    weights = table["n"].to_numpy()
    names, tongues = coded.dictionary.to_pylist(), langs.dictionary.to_pylist()
    found: Counter[tuple[int, ...]] = Counter()
    numbers = {w: i for i, w in enumerate(names)}
    is_hot = np.zeros((len(tongues), len(names) + 1), bool)  # the last column stands for -1
    for lang, word in hot:
        if lang in tongues and word.decode() in numbers:
            is_hot[tongues.index(lang), numbers[word.decode()]] = True
    leading = np.logical_and.accumulate(is_hot[codes[:, :1], codes[:, 1:LONGEST]], axis=1).sum(axis=1)
    for row, length, count in frequent_parts(codes, weights, least):
        if length > 2 and (length > LONGEST or leading[row] < length - 1):
            found[tuple(codes[row, :length].tolist())] = count
    for length in range(2, LONGEST):
        own = np.flatnonzero(leading >= length)
        for key, n in zip(map(tuple, codes[own, : length + 1].tolist()), weights[own].tolist(), strict=True):
            found[key] += n
    phrases = [" ".join(names[c] for c in key[1:]) for key in found]
    arrays = [pa.array([tongues[key[0]] for key in found], pa.string()), pa.array(phrases, pa.string()), pa.array(found.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", "n"])


def _frequent(suffixes: DataFrame, hot: frozenset[tuple[str, bytes]], least: int) -> DataFrame:
    """``lang, phrase, f`` of all phrases of two to five words found ``least`` times."""
    routed = suffixes.repartition("lang", F.expr("substring_index(suffix, ' ', depth)")).sortWithinPartitions("suffix", "lang")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= HELD:
                table = pa.Table.from_batches(held)
                leading = pc.binary_join(pc.list_slice(pc.split_pattern(table["suffix"], " ", max_splits=2), 0, 2), " ")
                cut = pc.index(leading, leading[-1]).as_py()  # more suffixes may begin like the last ones
                if cut:
                    yield _sorted_out(table.slice(0, cut), hot, least)
                held = table.slice(cut).to_batches()
        if held:
            yield _sorted_out(pa.Table.from_batches(held), hot, least)

    found = routed.mapInArrow(sort, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least)


def _parts(words: str, shortest: int) -> Column:
    """All runs of ``shortest`` words or more in the array ``words`` but the whole."""
    return F.expr(f"""flatten(transform(sequence({shortest}, greatest({shortest}, size({words}) - 1)), k ->
        transform(sequence(1, size({words}) - k + 1), i -> array_join(slice({words}, i, k), ' '))))""")


def mine_phrases(docs: DataFrame, least: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of two to
    five words of every language that stand ``least`` times or more.

    ``a`` counts all places of the phrase inside pieces of text, overlapping ones
    included, ``l`` and ``r`` those of its two parts, and ``n`` all words of the
    language. ``score`` is 1000 * a * n / (l * r), rounded down, at the cut where
    it is lowest (the first of equal ones). A phrase that never stands outside a
    longer frequent one is left out. Order: score and ``a`` descending, then the
    phrase's bytes. NULL languages count as ``und``; NULL and empty texts have no
    words; repeated rows count each time. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs[lang_col], F.lit("und")).alias("lang"), docs[text_col].alias("text"))
    folder = new_work_dir(spark, "phrases")
    words = _counted(texts).groupBy("lang", F.col("suffix").alias("phrase")).agg(F.sum("n").alias("f"))
    words.write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    everything = words.agg(F.sum("f")).first()[0] or 0
    common = words.where(F.col("f") * HOT_SHARE > everything).collect()  # fewer than HOT_SHARE rows
    hot = frozenset((r["lang"], r["phrase"].encode()) for r in common)
    frequent = BitTable(words.where(F.col("f") >= least), F.xxhash64(F.concat_ws(" ", "lang", "phrase")))
    # Two pairs that share a number let more suffixes pass; their counts stay right.
    pairs = _counted_pairs(texts, frequent).groupBy("pair").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    pairs.select("pair").write.parquet(f"{folder}/pairs")
    together = BitTable(spark.read.parquet(f"{folder}/pairs"), F.col("pair"))
    _frequent(_counted(texts, frequent, together, hot=hot), hot, least).write.parquet(f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases").withColumn("words", F.split("phrase", " "))

    covered = phrases.where(F.size("words") > 2).select("lang", F.explode(_parts("words", 2)).alias("phrase"), F.col("f").alias("a"))
    counts = words.where(F.col("f") >= least).unionByName(phrases.select("lang", "phrase", "f"))
    cuts = phrases.join(covered.withColumnRenamed("a", "f").distinct(), ["lang", "phrase", "f"], "left_anti").select(
        "lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")
    ).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest")
    )
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(cast(a * 1000BD as decimal(22, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    result = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return result.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
