"""From raw documents to token ids for training a language model, in five stages.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables, and returns a DataFrame. ``run`` stores the result of every
stage in the shared work folder before the next one reads it.

All stages take rows with null or repeated ids one by one, and leave other columns as
they are, whatever their names. Empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.llm import byte_pairs, jaccard_join, line_chunks, quality_rules, source_mix
from dimflow.llm.textblocks import stored
from dimflow.sources.tables import table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts have too few words and
    go; equal rows have one verdict."""
    return quality_rules.keep_good(docs, table(spark, sf_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of several lines that another document keeps. No row
    goes, though its text can become empty; of equal rows all keep their lines."""
    return line_chunks.drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, equal rows included. Texts without words
    are near copies of nothing."""
    return jaccard_join.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them. A null source is one of its own."""
    return source_mix.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts; null and empty texts have none."""
    return byte_pairs.encode_texts(docs, byte_pairs.rank_path())


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_passages),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-').lower()}")
    return docs
