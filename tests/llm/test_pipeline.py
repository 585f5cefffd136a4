"""The corpus pipeline over a small table set with copies, a leak and clashing columns put in."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with made-up further columns, three copies of one text and one benchmark text."""
    given, path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    docs, benchmark = (spark.read.parquet(f"{given}/{name}.parquet") for name in ("documents", "benchmark"))
    text = " ".join(f"planted{i}" for i in range(80))
    leak = benchmark.orderBy(F.desc(F.length("text"))).first().text
    planted = [(900_001 + i, t, "en", "src0", len(t or "")) for i, t in enumerate([text, text.upper(), text + "\n", leak, None])]
    extra = docs.unionByName(spark.createDataFrame(planted, docs.schema)).withColumn("mix_time", F.lit("own")).withColumn("hash", F.lit(1))
    extra.write.parquet(f"{path}/documents.parquet")
    benchmark.write.parquet(f"{path}/benchmark.parquet")
    spark.read.parquet(f"{given}/labels.parquet").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = set(docs.columns), docs.count()
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder).cache()
        ids = {r.doc_id for r in found.select("doc_id").collect()}
        if name != "token_files":
            assert set(found.columns) == columns
        if name == "near_duplicates":
            assert ids & {900_001, 900_002, 900_003} == {900_001}
        if name == "decontamination":
            assert 900_004 not in ids and 900_001 in ids
        docs = found
    assert 0 < len(ids) < before
    rows = docs.orderBy("start").select("start", "n_tokens").collect()
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


def test_stages_of_the_whole_run(spark, folder):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near_duplicates", "decontamination", "source_mix", "token_files"]
    assert corpus_pipeline.run(spark, folder).count() > 100
