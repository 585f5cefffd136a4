"""Benchmark texts inside training documents, by a positional inverted index.

Of every window of a benchmark item the two rarest words are chosen by their
document frequency in the corpus. The positions of these words in all documents
are stored as postings. Where such a word stands at place p of an item and at
place q of a document, the item would have to start at q - p. The postings of the
rarest word name the documents to look at; there its starts are intersected with
those of the other word. Where they agree, the words around are compared; where
they nearly agree, the item is reported as near.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railspark.llm.bits import BitTable, key_of
from railspark.llm.words import words_of
from railspark.session import new_work_dir

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"  # as words_of cuts them
HELD = 100_000  # different words that a task remembers


class _Known:
    """Which words a table holds, remembering what was asked before."""

    def __init__(self, wanted: BitTable):
        self.wanted = wanted
        self.asked: set[bytes] = set()
        self.held: set[bytes] = set()
        self.keys: dict[bytes, int] = {}

    def among(self, words: set[bytes]) -> set[bytes]:
        """Those of ``words`` that the table holds; their keys are in ``keys``."""
        if len(self.asked) > HELD:
            for remembered in (self.asked, self.held, self.keys):
                remembered.clear()
        new = words - self.asked
        found = {word: key for word in new if (key := key_of(word)) in self.wanted}
        self.keys |= found
        self.held.update(found)
        self.asked |= new
        return words & self.held


def _document_frequency(texts: DataFrame, wanted: BitTable) -> DataFrame:
    """``key, n``: in how many rows each word of ``wanted`` occurs."""

    def rows(found: Counter[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        known = _Known(wanted)
        for batch in batches:
            for text in batch.column("text"):
                found.update([known.keys[word] for word in known.among(set(words_of(text.as_py())))])
            if len(found) > HELD:
                yield rows(found)
                found = Counter()
        yield rows(found)

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _item_words(items: DataFrame) -> DataFrame:
    """``item, text, key``: the different words of each item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [[key_of(w) for w in set(words_of(text.as_py()))] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.list_(pa.int64()))], ["item", "text", "keys"])

    words = items.mapInArrow(split, f"item {dict(items.dtypes)['item']}, text string, keys array<long>")
    return words.select("item", "text", F.explode("keys").alias("key"))


def _anchors(items: DataFrame, window: int) -> DataFrame:
    """``item, first, second, at, other, passage, start, least``: for the windows
    of each item the keys of the two rarest words and their places, and the
    passage from place ``start`` on that all windows with these two make up.

    ``items`` has ``item, text`` and ``known``, the document frequency of its
    words. Windows with a word that no document holds are left out.
    """
    types = {"first": pa.int64(), "second": pa.int64(), "at": pa.int32(), "other": pa.int32(), "passage": pa.binary(), "start": pa.int32(), "least": pa.int32()}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, (text, known) in enumerate(zip(batch.column("text"), batch.column("known"), strict=True)):
                frequency, words = {k["key"]: k["n"] for k in known.as_py()}, words_of(text.as_py())
                keys, size = [key_of(w) for w in words], min(window, len(words))
                starts = defaultdict(list)
                for start in range(len(words) - size + 1):
                    places = range(start, start + size)
                    if all(keys[p] in frequency for p in places):
                        order = sorted(places, key=lambda p: (frequency[keys[p]], p))[:2]
                        starts[order[0], order[-1]].append(start)
                for (a, b), own in starts.items():
                    rows.append((i, keys[a], keys[b], a, b, b" ".join(words[own[0] : own[-1] + size]), own[0], size))
            numbers, *columns = zip(*rows, strict=True) if rows else [()] * (1 + len(types))
            arrays = [pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(numbers, pa.int64())), *arrays], ["item", *types])

    schema = "first long, second long, at int, other int, passage binary, start int, least int"
    return items.mapInArrow(choose, f"item {dict(items.dtypes)['item']}, {schema}")


def postings(texts: DataFrame, wanted: BitTable) -> DataFrame:
    """``key, id, hash, places``: where the words of ``wanted`` stand in each row
    of ``texts (id, text, hash)``; stored in the shared folder by word."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Known(wanted)
        for batch in batches:
            rows, keys, places = [], [], []
            for i, text in enumerate(batch.column("text")):
                words = words_of(text.as_py())
                held = known.among(set(words))
                own = defaultdict(list)
                for place, word in enumerate(words):
                    if word in held:
                        own[known.keys[word]].append(place)
                rows += [i] * len(own)
                keys += own.keys()
                places += own.values()
            taken = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "hash")]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *taken, pa.array(places, pa.list_(pa.int32()))], ["key", "id", "hash", "places"])

    path = new_work_dir(texts.sparkSession, "word-postings")
    found = texts.mapInArrow(index, f"key long, id {dict(texts.dtypes)['id']}, hash long, places array<int>")
    found.sortWithinPartitions("key").write.parquet(path)
    return texts.sparkSession.read.schema(found.schema).parquet(path)


def _candidates(texts: DataFrame, items: DataFrame, window: int, slop: int) -> DataFrame:
    """``id, hash, item, passage, least, starts``: passages of items whose two
    rarest words stand in a document at starts that differ by ``slop`` at most.
    ``starts`` lists where the passage would begin if they agree."""
    words = _item_words(items)
    frequency = _document_frequency(texts, BitTable(words.select("key").distinct(), F.col("key")))
    known = words.join(frequency, "key").groupBy("item", "text").agg(F.collect_list(F.struct("key", "n")).alias("known"))
    spark, path = texts.sparkSession, new_work_dir(texts.sparkSession, "benchmark-anchors")
    _anchors(known, window).write.parquet(path)
    anchors = spark.read.parquet(path)
    keys = anchors.select(F.explode(F.array("first", "second")).alias("key")).distinct()
    index = postings(texts, BitTable(keys, F.col("key")))
    rarest = index.select(F.col("key").alias("first"), "id", "hash", "places")
    other = index.select(F.col("key").alias("second"), F.col("id").alias("other_id"), F.col("hash").alias("other_hash"), F.col("places").alias("other_places"))
    met = anchors.join(rarest, "first").join(
        other.alias("o"), (F.col("o.second") == anchors["second"]) & F.col("id").eqNullSafe(F.col("other_id")) & (F.col("hash") == F.col("other_hash"))
    )
    starts = met.select(
        "id", "hash", "item", "passage", "least", "start",
        F.transform("places", lambda p: p - F.col("at")).alias("a"), F.transform("other_places", lambda p: p - F.col("other")).alias("b"),
    )
    near = F.flatten(F.transform("b", lambda s: F.sequence(s - slop, s + slop)))
    return starts.where(F.arrays_overlap("a", near)).select(
        "id", "hash", "item", "passage", "least", F.transform(F.array_intersect("a", "b"), lambda s: s + F.col("start")).alias("starts")
    )


def _runs(words: list[bytes], passage: list[bytes], start: int, least: int) -> list[tuple[int, int]]:
    """Stretches of at least ``least`` words that are equal when ``passage`` is laid
    on ``words`` from ``start`` on, as places in ``words``."""
    first, last = max(start, 0), min(start + len(passage), len(words))
    same = np.array([words[q] == passage[q - start] for q in range(first, last)], np.int8)
    edges = np.flatnonzero(np.diff(same, prepend=0, append=0)).reshape(-1, 2) + first
    return [(a, b) for a, b in edges.tolist() if b - a >= least]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 4, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``id_col, n_words, n_hit, items, near_items,
    text_hash``.

    A document word is hit when it lies in an exact occurrence of ``window``
    consecutive words of an item, or of the whole item if that is shorter.
    ``items`` are the ids of the items so found, ``near_items`` of those whose
    two rarest words of some window stand in the document within ``slop`` words
    of their distance in the item (exact matches included); both are distinct.
    NULL and wordless texts have no words and match nothing. Rows that repeat
    an id are judged one by one. Items that share an id count as one, so do
    those without an id: they are listed as one NULL, at the end. Other columns
    are not read.
    """
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.xxhash64(docs[text_col]).alias("hash"))
    items = benchmark.select(benchmark[item_id_col].alias("item"), benchmark[item_text_col].alias("text")).where("text IS NOT NULL").distinct()
    path = new_work_dir(docs.sparkSession, "benchmark-passages")
    _candidates(texts, items, window, slop).groupBy(F.col("id").alias("in_id"), F.col("hash").alias("in_hash")).agg(
        F.collect_set(F.struct("item", "passage", "least", "starts")).alias("found")
    ).write.parquet(path)
    per_row = docs.sparkSession.read.parquet(path)
    # A list of ids is short enough to go to the texts where the passages are not; only suspect texts move.
    per_row.select("in_id", "in_hash").write.parquet(f"{path}-ids")
    listed = docs.sparkSession.read.parquet(f"{path}-ids")
    same = (F.col("hash") == F.col("in_hash")) & F.col("id").eqNullSafe(F.col("in_id"))
    suspect = texts.join(listed, same, "left_semi").dropDuplicates(["id", "hash"]).join(per_row, same)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(items: set) -> list:
            return sorted(items - {None}) + [None] * (None in items)

        for batch in batches:
            hits, exact, near = [], [], []
            for text, found in zip(batch.column("text"), batch.column("found"), strict=True):
                words, places = words_of(text.as_py()), found.as_py() or []
                hit, items = np.zeros(len(words), bool), set()
                for place in places:
                    passage = place["passage"].split(b" ")
                    for start in place["starts"]:
                        for a, b in _runs(words, passage, start, place["least"]):
                            hit[a:b] = True
                            items.add(place["item"])
                hits.append(int(hit.sum()))
                exact.append(listed(items))
                near.append(listed({f["item"] for f in places}))
            lists = pa.list_(batch.column("found").type.value_type.field("item").type)
            columns = [pa.array(hits, pa.int64()), pa.array(exact, lists), pa.array(near, lists)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hash"), *columns], ["in_id", "in_hash", "n_hit", "items", "near_items"])

    lists = f"array<{dict(items.dtypes)['item']}>"
    compared = suspect.select("id", "hash", "text", "found").mapInArrow(
        compare, f"in_id {dict(texts.dtypes)['id']}, in_hash long, n_hit long, items {lists}, near_items {lists}"
    )
    counted = texts.select("id", "hash", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    none = F.array().cast(lists)
    return counted.join(compared, same, "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"), F.col("hash").alias("text_hash"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which :func:`find_benchmark` hits no word, with all columns."""
    found = find_benchmark(docs, benchmark, id_col=id_col, text_col=text_col, **options).where("n_hit > 0")
    path = new_work_dir(docs.sparkSession, "contaminated")  # stored, so that a short list is joined where the documents lie
    found.select(F.col(id_col).alias("bad_id"), F.col("text_hash").alias("bad_hash")).distinct().write.parquet(path)
    bad = docs.sparkSession.read.parquet(path)
    same = docs[id_col].eqNullSafe(bad["bad_id"]) & (F.xxhash64(docs[text_col]) == bad["bad_hash"])
    return docs.join(bad, same, "left_anti")
