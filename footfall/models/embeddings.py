"""Product embeddings in which products browsed together have similar vectors."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    inline,
    lit,
    log1p,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from footfall.operators.ranking import with_row_number
from footfall.plans.steps import build_product_steps
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table
from footfall.workspace import materialize


def _count_cooccurrences(actions: DataFrame) -> DataFrame:
    """Count (product, ``context``) pairs that are adjacent in a session, plus self-pairs."""
    pairs = (("target", "source"), ("source", "target"), ("target", "target"))
    entries = (
        struct(col(a).alias("product_id"), col(b).alias("context")) for a, b in pairs
    )
    contexts = build_product_steps(actions).select(inline(array(*entries))).dropna()
    return contexts.groupBy("product_id", "context").count()


def embed_products(
    actions: DataFrame, dimensions: int = 32, seed: int = 0, blocks: int = 4
) -> DataFrame:
    """Compute an L2-normalized ``embedding`` for each product clicked in a session.

    Dot products give cosine similarity. The product-context matrix is factorised with implicit ALS,
    which keeps the vectors distributed at any catalogue size, whereas Word2Vec holds the whole
    model in each task. The vectors are partitioned into ``blocks`` blocks. Increase this with
    cluster size, but note that, like the seed, it affects the random initialization.
    """
    counts = materialize(_count_cooccurrences(actions))
    if counts.isEmpty():
        return counts.select(
            "product_id", array().cast("array<float>").alias("embedding")
        )
    products = counts.where(col("product_id") == col("context")).select("product_id")
    index = with_row_number(
        products, [], pmod(xxhash64("product_id"), 1024), ["product_id"]
    )
    index = materialize(
        index.select("product_id", col("number").cast("int").alias("id"))
    )
    ratings = (
        counts.join(index.toDF("product_id", "user"), "product_id")
        .join(index.toDF("context", "item"), "context")
        .select("user", "item", log1p("count").alias("rating"))
    )
    als = ALS(rank=dimensions, maxIter=8, implicitPrefs=True, alpha=5.0, seed=seed)
    als.setNumBlocks(blocks)
    factors = als.fit(ratings).userFactors
    norm = sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + x * x))
    unit_vector = transform("features", lambda x: (x / col("length")).cast("float"))
    factors_with_norm = factors.withColumn(
        "length", when(norm > 0, norm).otherwise(1.0)
    )
    return factors_with_norm.join(index, "id").select(
        "product_id", unit_vector.alias("embedding")
    )


def product_embeddings(spark: SparkSession, source: str, blocks: int = 4) -> DataFrame:
    """Learn product embeddings from sessions, for similarity search and downstream models."""
    return embed_products(read_table(spark, source, ACTIONS), blocks=blocks)
