"""Pipeline that turns raw documents into a sharded training mix.

Each stage consumes the output of the previous one. Stage outputs are materialized as Parquet in
the cluster's shared directory, so losing an executor recomputes at most part of one stage.

Usage: python corpus_pipeline.py SOURCE OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from footfall.llm.decontamination import decontaminate
from footfall.llm.mixing import mix_sources
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.quality import keep_good
from footfall.llm.queries import MIX_OPTIONS, NUM_SHARDS, train_quality_network
from footfall.llm.sharding import assign_shards, write_shards
from footfall.session import build_session
from footfall.sources.tables import read_raw_table
from footfall.workspace import ScratchSpace, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the source's labelled documents."""
    return keep_good(docs, train_quality_network(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return decontaminate(docs, read_raw_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source reaches its target share of words."""
    return mix_sources(docs, **MIX_OPTIONS)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, balancing the shards by size in bytes."""
    return assign_shards(docs, NUM_SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source's ``documents`` table, then clean up intermediate tables."""
    docs = read_raw_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace() as scratch:
        for stage in intermediate_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Build a sharded training mix from raw documents."
    )
    parser.add_argument(
        "source", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    arguments = parser.parse_args()
    write_shards(run(build_session(), arguments.source), arguments.output)
