"""Logistic regression shared by the scoring models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from footfall.operators.frames import rebind_to_session, shuffle_partitions

NUM_HASHED_FEATURES = 1 << 12


def _vectorize(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    input_cols = list(numeric)
    if categorical:
        hasher = FeatureHasher(numFeatures=NUM_HASHED_FEATURES, outputCol="_hashed")
        df = (
            hasher.setInputCols(categorical)
            .setCategoricalCols(categorical)
            .transform(df)
        )
        input_cols.append("_hashed")
    return VectorAssembler(inputCols=input_cols, outputCol="features").transform(df)


def fit_and_score(
    df: DataFrame,
    training: DataFrame,
    key: str,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit on ``training`` and add ``score``, the probability that ``label`` is true, to ``df``.

    ``penalty`` is the L2 regularization strength. Like a prior, its effect decreases as the
    training set grows. If the training set lacks either class, every row gets the smoothed base
    rate. Examples are sorted by their unique ``key`` so that the summation order, and therefore the
    fit, does not depend on input partitioning.
    """
    n_examples, n_positives = training.agg(count("*"), count_if(label)).first()
    if n_positives in (0, n_examples):
        return df.withColumn("score", lit((n_positives + 1) / (n_examples + 2)))
    estimator = LogisticRegression(
        regParam=penalty / n_examples, standardization=False, maxIter=60
    )
    # The model is serialized to tasks along with its training session, and a session that has ever
    # held an Observation can't be serialized. Train in a new session to avoid this.
    spark = df.sparkSession
    columns = [*numeric, *categorical, label]
    labelled = (
        rebind_to_session(spark.newSession(), training.select(key, *columns))
        .repartition(shuffle_partitions(spark, n_examples), key)
        .sortWithinPartitions(key)
        .withColumn("label", col(label).cast("double"))
    )
    model = estimator.fit(_vectorize(labelled, numeric, categorical))
    scored = model.transform(_vectorize(df, numeric, categorical))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))
