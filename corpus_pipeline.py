"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. The first stage drops null or empty texts, and the second removes duplicate rows. Other
nulls and extra columns pass through, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm.decontamination import decontaminate
from larder.llm.jobs import NUM_SHARDS
from larder.llm.mixing import assign_cyclic_weights, mix
from larder.llm.quality import filter_by_rules
from larder.llm.sharding import assign_shards, uniform_shard_weights
from larder.llm.simhash import drop_near_duplicates
from larder.sources.inputs import read_table
from larder.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return filter_by_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Copies keep the original id."""
    return mix(docs, assign_cyclic_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    return assign_shards(docs, uniform_shard_weights(NUM_SHARDS))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", remove_benchmark),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
