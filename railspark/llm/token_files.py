"""Binary files of token ids, with Elias-Fano encoded document boundaries.

A file holds the documents of one range of ids, in ascending order, or one
stretch of another order that was asked for::

    token ids, 2 or 4 bytes each, one document after the other
    boundaries   where each document ends, Elias-Fano
    document ids less the smallest, Elias-Fano; in another order than by id,
                 8 bytes each, and one bit each that tells whether there is an id
    footer       FOOTER: lengths, counts and the smallest id

Files are written by the tasks that encode, wherever the shared folder lies,
and listed in a table once their task is committed; files of lost or repeated
attempts are not listed, so nobody reads them.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railspark.session import new_work_dir

FOOTER = "<4sIQQQQQq"  # mark, bytes of an id, ids, documents, documents without id, bytes of both lists, smallest id
MARK, MARK_ORDERED = b"TOKS", b"TOKO"  # by id, in another order
LIST = "<QQB7x"  # values, largest value, low bits
SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    """A sorted list of whole numbers in about 2 + log2(largest / length) bits each.

    The ``low`` bits of each value are stored as they are; the rest counts up in
    unary, as one set bit per value. ``select`` finds the i-th set bit from the
    nearest of the positions kept for every 256th, so single values are read
    without decoding the list.
    """

    n: int
    largest: int
    low: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, largest = len(values), int(values[-1]) if len(values) else 0
        low = max(0, (largest // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
        ones = np.zeros((largest >> low) + n + 1, np.uint8)
        ones[(values >> np.uint64(low)).astype(np.int64) + np.arange(n)] = 1
        return cls._of(n, largest, low, np.packbits(bits.astype(np.uint8).ravel()), np.packbits(ones))

    @classmethod
    def _of(cls, n: int, largest: int, low: int, lows: np.ndarray, highs: np.ndarray) -> EliasFano:
        before = np.cumsum(np.bitwise_count(highs), dtype=np.int64)
        samples = np.searchsorted(before, np.arange(0, n, SAMPLE) + 1)  # byte that holds every 256th set bit
        return cls(n, largest, low, lows, highs, np.stack([samples, before[samples] - np.bitwise_count(highs[samples])]))

    def to_bytes(self) -> bytes:
        return struct.pack(LIST, self.n, self.largest, self.low) + self.lows.tobytes() + self.highs.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, largest, low = struct.unpack_from(LIST, data)
        rest = np.frombuffer(data, np.uint8, offset=struct.calcsize(LIST))
        cut = (n * low + 7) // 8
        return cls._of(n, largest, low, rest[:cut], rest[cut:])

    def _position(self, i: int) -> int:
        """Where set bit number ``i`` stands in the unary part."""
        byte, seen = (int(x) for x in self.samples[:, i // SAMPLE])
        while seen + int(self.highs[byte]).bit_count() <= i:
            seen += int(self.highs[byte]).bit_count()
            byte += 1
        return 8 * byte + int(np.flatnonzero(np.unpackbits(self.highs[byte : byte + 1]))[i - seen])

    def select(self, i: int) -> int:
        """Value number ``i``, from 0."""
        first = i * self.low
        bits = np.unpackbits(self.lows[first // 8 : (first + self.low + 7) // 8])[first % 8 :][: self.low]
        return (self._position(i) - i) << self.low | sum(int(b) << k for k, b in enumerate(bits))

    def values(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The values from number ``first`` to before ``last``; only their part of the list is decoded."""
        last = self.n if last is None else last
        if first >= last:
            return np.zeros(0, np.uint64)
        start, end = self._position(first), self._position(last - 1)
        ones = np.flatnonzero(np.unpackbits(self.highs[start // 8 : end // 8 + 1])[start % 8 :])[: last - first] + start
        highs = (ones - np.arange(first, last)).astype(np.uint64)
        cut = first * self.low
        bits = np.unpackbits(self.lows[cut // 8 : (last * self.low + 7) // 8])[cut % 8 :][: (last - first) * self.low]
        bits = bits.reshape(last - first, self.low).astype(np.uint64)
        return highs << np.uint64(self.low) | (bits << np.arange(self.low, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


MARKS = ".,;:!?"
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-įıĲ-ſ]+")  # letters that lower case turns into one letter
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to str.split, characters with ids of their own to tokenizers
PARTED_WORD = re.compile(r"[\S\x1c-\x1f]+")
_SAME = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SAME)}  # as byte-level models write bytes


class WordEncoder:
    """Encodes texts word by word, remembering the ids of up to ``most`` words.

    For byte-level tokenizers that lower-case, never join what white space
    separates, and part letters from the punctuation marks behind them. Latin
    words then go to the model directly; all others, and marks, take the whole
    way through the tokenizer.
    """

    def __init__(self, path: str, most: int = 500_000):
        self.tokenizer, self.most, self.known = Tokenizer.from_file(path), most, {}
        self.model = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit numbers."""
        words = PARTED_WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        return b"".join([self.known.get(w) or self._learn(w) for w in words])

    def _learn(self, word: str) -> bytes:
        if len(self.known) >= self.most:
            self.known.clear()
        letters = word.rstrip(MARKS)
        if not LATIN_WORD.fullmatch(letters):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif letters != word or not letters.islower():
            parts = [letters.lower(), word[len(letters) :]]
            self.known[word] = found = b"".join([self.known.get(p) or self._learn(p) for p in parts if p])
            return found
        else:
            ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS))]
        self.known[word] = found = np.array(ids, "<u4").tobytes()
        return found


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per worker process, which serves its tasks one after the other."""
    return WordEncoder(path)


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def write_token_files(
    docs: DataFrame, tokenizer: str, end_id: int | None = None, id_bytes: int = 2, id_col: str = "doc_id", text_col: str = "text",
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Encode all texts, write the files, and return their list: ``number, file, documents, ids``.

    The documents of file ``number`` come before those of the next. Each
    document ends with ``end_id`` if given. Documents are sorted by the columns
    ``order_by``, if any, then by id; rows with equal ids are sorted by text,
    rows without an id come first. ``id_bytes`` is 2 for vocabularies of
    up to 65,536 ids, else 4. NULL texts count as empty.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "tokens")
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        number, name = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.tok"
        lengths, ids = [], []
        store, path = _open(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path) as out:
            for batch in batches:
                for text in batch.column("text"):
                    found = np.frombuffer(encoder.encode(text.as_py() or "") + end, "<u4")
                    out.write(found.astype(f"<u{id_bytes}").tobytes())
                    lengths.append(len(found))
                ids.append(batch.column("id"))
            named = pa.chunked_array(ids, pa.int64())
            total, missing, first = int(sum(lengths)), named.null_count, 0
            ends = EliasFano.encode(np.cumsum(lengths, dtype=np.uint64)).to_bytes()
            if order_by:
                valid = named.is_valid().to_numpy()
                names = named.fill_null(0).to_numpy().astype("<i8").tobytes() + np.packbits(valid).tobytes()
            else:
                own = named.drop_null().to_numpy()
                first = int(own[0]) if len(own) else 0
                names = EliasFano.encode((own.view(np.uint64) - np.int64(first).view(np.uint64))).to_bytes()
            mark = MARK_ORDERED if order_by else MARK
            out.write(ends + names + struct.pack(FOOTER, mark, id_bytes, total, len(lengths), missing, len(ends), len(names), first))
        yield pa.RecordBatch.from_pylist([{"number": number, "file": name, "documents": len(lengths), "ids": total}])

    keys = [f"key{i}" for i in range(len(order_by))]
    rows = docs.select(
        docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"), *[docs[c].alias(k) for c, k in zip(order_by, keys, strict=True)]
    )
    listed = f"{folder}/files"
    order = [*map(F.col, keys), F.col("id"), F.xxhash64("text")]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    ranged.mapInArrow(write, "number long, file string, documents long, ids long").write.parquet(listed)
    return spark.read.parquet(listed)


def read_token_files(files: DataFrame, id_col: str = "doc_id", block: int = 1 << 22) -> DataFrame:
    """Read the listed files back: one row per document with ``id_col, start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers). About ``block`` ids are held at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _open(row["file"])
                with store.open_input_file(path) as f:
                    yield from _documents(f, row["before"], block)

    before = F.coalesce(F.sum("ids").over(Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    numbered = files.where("documents > 0").select("number", "file", before.alias("before"))  # one row per file
    spread = numbered.repartition(F.col("number"))
    found = spread.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumnRenamed("id", id_col)


def _documents(f: pa.NativeFile, before: int, block: int) -> Iterator[pa.RecordBatch]:
    footer = struct.calcsize(FOOTER)
    mark, width, total, n, missing, ends_size, names_size, first = struct.unpack(FOOTER, f.read_at(footer, f.size() - footer))
    if mark not in (MARK, MARK_ORDERED):
        raise ValueError("not a token file")
    lists = f.read_at(ends_size + names_size, total * width)
    ends = EliasFano.from_bytes(lists[:ends_size])
    listed = EliasFano.from_bytes(lists[ends_size:]) if mark == MARK else None

    def names(at: int, to: int) -> pa.Array:
        if listed is None:
            valid = np.unpackbits(np.frombuffer(lists, np.uint8, offset=ends_size + 8 * n)[at // 8 : (to + 7) // 8])[at % 8 :][: to - at]
            return pa.array(np.frombuffer(lists, "<i8", to - at, ends_size + 8 * at), mask=valid == 0)
        known = listed.values(max(at - missing, 0), max(to - missing, 0)) + np.int64(first).view(np.uint64)
        return pa.concat_arrays([pa.nulls(to - at - len(known), pa.int64()), pa.array(known.view(np.int64))])

    at = start = 0
    while at < n:
        most = range(min(n, at + block))
        to = max(at + 1, bisect_right(most, start + block, lo=at, key=ends.select))
        cuts = np.concatenate([[0], ends.values(at, to).astype(np.int64) - start])
        ids = np.frombuffer(f.read_at(int(cuts[-1]) * width, start * width), f"<u{width}").astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        columns = [names(at, to), pa.array(before + start + cuts[:-1]), pa.array(np.diff(cuts)), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids_crc32"])
        at, start = to, start + int(cuts[-1])


def token_index(docs: DataFrame, tokenizer: str, end_id: int | None = None, **options) -> DataFrame:
    """Write ``docs`` as token files and return what reading them back gives."""
    return read_token_files(write_token_files(docs, tokenizer, end_id, **options), options.get("id_col", "doc_id"))
