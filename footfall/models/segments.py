"""Clustering users by the categories they click."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from footfall.functions.actions import is_category_click
from footfall.operators.joins import join_dimension
from footfall.operators.ranking import with_row_number
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def _compute_category_shares(actions: DataFrame) -> DataFrame:
    return (
        actions.where(is_category_click())
        .groupBy("user_id", col("click_category_id").alias("category"))
        .count()
        .withColumn("click_count", F.sum("count").over(Window.partitionBy("user_id")))
        .withColumn("share", col("count") / col("click_count"))
    )


def _build_feature_vectors(shares: DataFrame) -> DataFrame:
    """Build a sparse feature vector per user, with one dimension per category."""
    categories = shares.select("category").distinct()
    category_indices = with_row_number(
        categories, [], pmod("category", lit(1024)), ["category"]
    )
    entries = sort_array(
        collect_list(struct((col("number") - 1).alias("axis"), "share"))
    )
    sparse_vector = struct(
        lit(0).alias("type"),
        F.max("group_size").alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    # No SQL function builds a sparse vector, so round-trip through JSON.
    vector_json = to_json(struct(sparse_vector.alias("features")))
    features = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return (
        join_dimension(shares, category_indices, "category")
        .groupBy("user_id")
        .agg(features.alias("features"))
    )


def _assign_segments(vectors: DataFrame, k: int, seed: int) -> DataFrame:
    if vectors.isEmpty():
        return vectors.select("user_id", lit(0).alias("segment"))
    model = KMeans(k=k, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment").fit(
        vectors
    )
    return model.transform(vectors).select("user_id", "segment")


def segment_users(actions: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Cluster users by category shares with k-means.

    Return each user's ``segment`` and the squared ``distance`` to its centroid.
    """
    shares = materialize(_compute_category_shares(actions))
    assignments = materialize(
        _assign_segments(materialize(_build_feature_vectors(shares)), k, seed)
    )
    shares = shares.join(assignments, "user_id")
    centroids = (
        shares.groupBy("segment", "category")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("segment").count(), "segment")
        .select("segment", "category", (col("total") / col("count")).alias("mean"))
        .withColumn("norm", F.sum(col("mean") ** 2).over(Window.partitionBy("segment")))
    )
    # Expand the squared distance, so that only the user's non-zero categories are needed.
    distance = F.max("norm") + F.sum(col("share") * (col("share") - 2 * col("mean")))
    return (
        join_dimension(shares, centroids, ["segment", "category"])
        .groupBy("user_id", "click_count", "segment")
        .agg(greatest(distance, lit(0.0)).alias("distance"))
    )


def user_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster users into eight segments by the categories they click."""
    return segment_users(read_table(spark, source, ACTIONS))
