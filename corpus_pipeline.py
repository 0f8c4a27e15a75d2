"""The corpus pipeline: from raw documents to a training mixture in five stages.

Each stage takes (spark, docs, folder with the tables) and returns the documents that go on. Stages are written to the
cluster's shared folder and read again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tractflow.llm import contamination, language, mixing, secrets, simhash
from tractflow.llm.frames import stored, table
from tractflow.llm.queries import SHARES


def clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language compression tells clearly; those without letters or with a narrow margin go."""
    return language.identified_only(docs, language.dictionaries(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: three-word shingles, at most two differing bits."""
    return simhash.keep_one(docs, width=3, distance=2)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item."""
    return contamination.decontaminate(docs, table(spark, sf_dir, "benchmark"), width=10, remove="documents")


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with keys and passwords masked."""
    return secrets.redact(docs, secrets.scanner(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources have their target shares, in random order."""
    return mixing.mix(docs, SHARES)


STAGES = [
    ("language", clear_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("mixture", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
