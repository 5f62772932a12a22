"""Turn raw documents into tokenized training data, one stored stage after the other.

Each stage reads what its predecessor kept as Parquet, so a run that loses
executors repeats tasks of one stage only. All stages but the last return the
columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pingwatch.llm.line_duplicates import without_repeated_lines
from pingwatch.llm.mixing import mixed_documents
from pingwatch.llm.near_duplicates import keep_one_of_each
from pingwatch.llm.quality import keep_usual_documents
from pingwatch.llm.tokenizer import default_ranks, with_token_ids
from pingwatch.session import fresh_output


def reject_unusual(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text statistics are outliers for their language and source."""
    return keep_usual_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all lines that are equal or nearly so."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's byte-level BPE token ids."""
    return with_token_ids(docs, default_ranks())


STAGES = [
    ("quality rules", reject_unusual),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages; intermediate tables go to a new output folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_output(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
