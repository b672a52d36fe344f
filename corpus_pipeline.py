"""From raw documents to token files: the stages that turn ``documents`` into training data.

Each stage takes the documents that the one before it left, written as Parquet
and read again, and the folder of the tables.  All but the last return rows
with the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnkit.llm.decontamination import without_contamination
from churnkit.llm.line_quality import keep_content, train_line_model
from churnkit.llm.mixing import mix
from churnkit.llm.near_duplicates import one_of_each_group
from churnkit.llm.storage import place_in_files, read_table, stored
from churnkit.llm.token_files import tokenize, tokenizer_definition


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are short, repetitive or mostly boilerplate."""
    return keep_content(docs, train_line_model(docs, read_table(spark, sf_dir, "labels")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mix(docs)


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of the mix, which is that of the table's files, and return each document's place in them."""
    return tokenize(docs, tokenizer_definition("word_bpe_49k.json"), place_in_files())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("token output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
