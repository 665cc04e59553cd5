"""From raw documents to token files: quality, near duplicates, leaked test items, source mix, tokens.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage
before it kept. ``run`` writes each stage's result and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.decontamination import without_leaks
from cohortlens.llm.mixing import mixed_documents
from cohortlens.llm.near_duplicates import near_duplicate_groups
from cohortlens.llm.quality import good_documents
from cohortlens.llm.storage import shared_folder, written
from cohortlens.llm.token_files import token_stream_positions, word_tokenizer, write_token_files


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on ``labels``, rejects."""
    return good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target."""
    return mixed_documents(docs)


def to_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return each record's place in them."""
    path = shared_folder(spark, "tokens")
    write_token_files(docs, path, word_tokenizer(), end_id=1, by_word=True)
    return token_stream_positions(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaks),
    ("source_mix", mix_sources),
    ("token_files", to_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
