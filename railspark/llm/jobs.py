"""Each text operator bound to the tables of a folder: ``(spark, root)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.llm import decontamination, exact_dedup, licenses, lines, mixing, phrases, quality, secrets, simhash, token_files, toxicity, urls


# The last one is what makes a document rejected.
TOXICITY_CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

END_OF_DOCUMENT = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 150 % of all words takes, with
    sources weighing 3, 1 and 2 in turn and no document used more than twice."""
    plan = mixing.mixing_plan(_table(spark, root, "documents"), weights=(3, 1, 2), budget_share=1.5, max_epochs=2)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies", "finish")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the one that stays of all with the same text."""
    return exact_dedup.exact_groups(_table(spark, root, "documents"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """The licence statements in each document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """The secrets in each document, as spans; ``base_sha256`` is a digest of
    the spans of assignments, access keys and hexadecimal runs."""
    found = secrets.scan_secrets(_table(spark, root, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that three or more share."""
    kept = lines.drop_repeated_lines(_table(spark, root, "documents"), min_docs=3, min_length=20)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in how many."""
    found = decontamination.find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, root, "pages"), rules)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of each document's categories, by classifiers fitted to the labels."""
    docs = _table(spark, root, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_chain(docs, _table(spark, root, "labels"), TOXICITY_CATEGORIES))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """All documents as binary token files, and where each lies in them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.token_index(_table(spark, root, "documents"), vocabulary, END_OF_DOCUMENT)


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than by chance."""
    return phrases.mine_phrases(_table(spark, root, "documents"), least=100, top=2000)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document, and whether quality rules keep it and its source."""
    return quality.judge_quality(_table(spark, root, "documents"))
