"""Tests for range sharding with sampled boundaries."""

import zlib

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from footfall.llm.queries import document_shards
from footfall.llm.sharding import assign_shards, text_size, write_shards
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    read_parquet_rows,
    with_conflicting_columns,
)


def assert_contiguous_slots(assignments):
    for _, shard in assignments.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_assigns_all_documents_to_size_balanced_shards(spark, small_shop):
    assignments = document_shards(spark, small_shop).toPandas()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(small_shop, "documents")
    }
    assert sorted(
        zip(assignments.doc_id, assignments["size"], assignments.text_crc32)
    ) == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_contiguous_slots(assignments)
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()


def test_splits_only_hot_key_across_shards(spark):
    text_col = expr(
        "if(id % 3 = 0, repeat('same', 20), repeat(string(id div 6), 5 + id div 6 % 40))"
    )
    docs = spark.range(30_000).select(col("id").alias("doc_id"), text_col.alias("text"))
    sharded_df = assign_shards(docs, 8).withColumn("size", text_size())
    assignments = sharded_df.toPandas()
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert shard_sizes.max() / shard_sizes.min() < 1.06
    assert (assignments.groupby("text").shard.nunique() > 1).sum() == 1
    assert_contiguous_slots(assignments)
    assert_rows(
        assign_shards(docs.repartition(5), 8),
        collect_sorted_rows(sharded_df.drop("size")),
    )


def test_distributes_hot_key_row_numbering_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ids_df = session.range(0, 36_000, 1, 24).selectExpr(
        "id", "if(id % 3 > 0, id, null) AS doc_id"
    )
    sharded_df = assign_shards(
        with_conflicting_columns(ids_df.withColumn("text", F.hex("doc_id"))), 4
    )
    assignments = sharded_df.select(
        "id", "doc_id", "shard", "slot", spark_partition_id().alias("task")
    )
    assignments = assignments.toPandas()
    assert sorted(assignments.id) == list(range(36_000))
    assert_contiguous_slots(assignments)
    hot_key_rows = assignments[assignments.doc_id.isna()]
    assert hot_key_rows.slot.max() - hot_key_rows.slot.min() + 1 == len(hot_key_rows)
    assert hot_key_rows.task.value_counts().max() <= len(hot_key_rows) / 4


def test_written_shards_are_sorted_by_custom_key(spark, tmp_path):
    texts = [f"k{i}" for i in range(300)]
    write_shards(
        assign_shards(documents(spark, texts), 3, key=col("text")), f"{tmp_path}/out"
    )
    written_df = spark.read.parquet(f"{tmp_path}/out").orderBy("shard", "slot")
    assert [row.text for row in written_df.collect()] == sorted(texts)


def test_edge_case_rows_and_empty_table(spark):
    docs = make_edge_case_documents(spark)
    sharded_df = assign_shards(docs)
    assert sharded_df.columns == [*docs.columns, "slot"]
    expected = [(*row, "kept") for row in EDGE_CASE_ROWS]
    assert_rows(sharded_df.select("doc_id", "text", "source", "_range"), expected)
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())
    assert assign_shards(documents(spark, [])).collect() == []
