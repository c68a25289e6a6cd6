"""Prepare a text corpus for training: from raw documents to token ids, in five stages.

Each stage works on all rows that the one before it returned.  ``run`` writes every
stage's result to the shared folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelsift.llm.byte_pairs import encode_texts
from reelsift.llm.domain_mixing import mixed
from reelsift.llm.jaccard_join import one_of_each
from reelsift.llm.personal_data import without_personal_data
from reelsift.llm.quality_rules import keep_good_texts
from reelsift.llm.stored import stored
from reelsift.session import table_path


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return keep_good_texts(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest id."""
    return one_of_each(docs, width=5, percent=80)


def private_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by placeholders."""
    return without_personal_data(docs)


def balanced_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the languages' token shares are flatter; none is dropped."""
    return mixed(docs, domain="lang", least=1.0)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; the ids stand in ``token_ids``."""
    return encode_texts(docs, remembered=1 << 16).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", distinct_texts),
    ("personal data", private_texts),
    ("mixing", balanced_texts),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
