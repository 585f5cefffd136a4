"""Phrase mining and quality rules against plain versions, on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from railspark.llm import phrases, quality
from railspark.llm.bits import BitTable
from tests.llm import plain


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    words = [*"abcdefgh", "É", "x\x1cy", "don't", "𝔘", "New", "York"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(200)) for _ in range(40)]
    return [*texts, None, "", " \n ", "New York City is New York City", "rare words here", *["the same line again and again\n" * 50] * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ("en", "de", None, "und")[i % 4], f"s{i % 3}" if i % 7 else None, 1, "x", 0.5) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n int, host string, rate double").repartition(4)


@pytest.mark.parametrize(("least", "top", "hot_share"), [(20, 2000, 1000), (5, 30, 1000), (5, 2000, 10)])
def test_collocations(docs, least, top, hot_share, monkeypatch):
    """With and without words so frequent that phrases are routed by more of them."""
    monkeypatch.setattr(phrases, "HOT_SHARE", hot_share)
    found = sorted(tuple(r) for r in phrases.mine_phrases(docs, least, top).collect())
    assert found == plain.collocations([(r.lang, r.text) for r in docs.collect()], least, top)
    assert found


def test_quicksort_counts_leading_codes():
    draw = np.random.default_rng(4)
    codes, weights = draw.integers(-1, 3, (500, 4)).astype(np.int32), draw.integers(1, 4, 500)
    found = {tuple(codes[row, :n]): count for row, n, count in phrases.frequent_parts(codes, weights, 20)}
    expected = {}
    for row, weight in zip(codes.tolist(), weights, strict=True):
        for n in range(1, 5):
            if -1 in row[:n]:
                break
            expected[tuple(row[:n])] = expected.get(tuple(row[:n]), 0) + weight
    assert found == {k: v for k, v in expected.items() if v >= 20}


def test_measures(docs):
    found = quality.judge_quality(docs).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in found:
        assert tuple(row[m] for m in quality.MEASURES) == plain.measures(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert not (row.kept and row.base_failed)


def test_hosts_lose_all_documents(spark):
    """One host of junk loses its good document too; a small one is not judged by a single failure."""
    good = " ".join(f"word{i}" for i in range(60))
    junk = good + " |" * 20
    rows = [(f"good{h}", good) for h in range(5) for _ in range(20)] + [("bad", junk)] * 19 + [("bad", good), ("small", junk), ("small", "short"), (None, junk)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in quality.judge_quality(docs, max_rate=0.6).collect()}
    kept = [(rows[i][0], r.kept) for i, r in sorted(found.items())]
    assert kept == [(h, h != "bad" and t != "short") for h, t in rows]
    assert found[len(rows) - 1].host_rate is None


def test_rates_lie_between_own_and_common(spark):
    rows = [(h, h != "a", n) for h, fails, ok in (("a", 9, 1), ("b", 1, 99), ("c", 0, 3)) for n in [60] * ok + [1] * fails]
    measured = spark.createDataFrame([(h, n) for h, _, n in rows], "host string, n_words long")
    rates = {r.host: r.rate for r in quality.host_rates(measured, {"few": "n_words < 50"}).collect()}
    assert 10 / 113 < rates["a"] < 0.9
    assert 0.01 < rates["b"] < 10 / 113
    assert 0 < rates["c"] < 10 / 113


def test_equal_hosts_share_one_rate(spark):
    measured = spark.createDataFrame([(h, n) for h in "ab" for n in (1, 60, 60)], "host string, n_words long")
    assert {round(r.rate, 9) for r in quality.host_rates(measured, {"few": "n_words < 50"}).collect()} == {round(1 / 3, 9)}


def test_no_documents(docs):
    assert phrases.mine_phrases(docs.limit(0)).isEmpty()
    assert quality.judge_quality(docs.limit(0)).isEmpty()


def test_bit_table_answers_alike_for_one_key_and_many(spark):
    held = [-(1 << 63), -5, 0, 7, (1 << 63) - 1]
    table = BitTable(spark.createDataFrame([(k,) for k in held], "key long"), F.col("key"))
    keys = [*held, *range(-300, 300)]
    assert table.holds(np.array(keys, np.int64)).tolist() == [k in table for k in keys]
    assert all(k in table for k in held) and not table.holds(np.array([8, -6])).any()
