"""Attribution of orders to the same user's preceding ad clicks.

Neither model generates all order-click pairs, which would grow quadratically for a busy account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
)

from footfall.functions.actions import has_order
from footfall.functions.numbers import ceil_div, floor_div
from footfall.functions.times import DAY, MS_PER_SECOND, ms_to_epoch_second
from footfall.operators.frames import union_all
from footfall.operators.joins import as_of_join
from footfall.plans.ads import count_clicks
from footfall.sources.actions import filter_timed_actions
from footfall.sources.ad_log import read_clicks
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import read_table


def _count_orders_per_second(actions: DataFrame) -> DataFrame:
    grouped_orders = filter_timed_actions(actions.where(has_order())).groupBy(
        col("user_id").alias("uid"), "second"
    )
    return grouped_orders.agg(count("*").alias("orders"))


def attribute_last_click(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Count orders per ad, crediting each to the user's last click within ``lookback_seconds``."""
    # Order timestamps have second precision, so round click times up to a whole second.
    touchpoints = clicks.select(
        "uid",
        ceil_div("ms", MS_PER_SECOND).alias("second"),
        (-col("ms")).alias("age"),
        "ads_id",
    )
    attributed_orders = (
        as_of_join(
            _count_orders_per_second(actions),
            touchpoints,
            ["uid"],
            "second",
            lookback_seconds,
        )
        .withColumn("delay_ms", col("second") * MS_PER_SECOND + col("match.age"))
        .where(col("delay_ms") <= lookback_seconds * MS_PER_SECOND)
        .groupBy(col("match.ads_id").alias("ads_id"))
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("uid").alias("buyer_count"),
            F.sum(col("orders") * col("delay_ms") / MS_PER_SECOND).alias("delays"),
        )
        .withColumn("mean_delay_seconds", col("delays") / col("order_count"))
    )
    ad_metrics = count_clicks(clicks, "ads_id").join(
        attributed_orders.drop("delays"), "ads_id", "left"
    )
    return ad_metrics.fillna(0, ["order_count", "buyer_count"])


def ad_last_click_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Report orders per ad using last-click attribution with a 24-hour lookback window."""
    return attribute_last_click(
        read_clicks(spark, source), read_table(spark, source, ACTIONS)
    )


def _attribution_window_boundaries(
    clicks: DataFrame, lookback_seconds: int
) -> DataFrame:
    """Return the seconds when attribution windows open (+1) or close (-1), per user, day and ad."""
    start = ceil_div("ms", MS_PER_SECOND)
    end = ms_to_epoch_second("ms") + lookback_seconds + 1
    day_start = col("day") * DAY
    boundaries = array(
        struct(greatest(start, day_start).alias("second"), lit(1).alias("change")),
        struct(least(end, day_start + DAY).alias("second"), lit(-1).alias("change")),
    )
    days = sequence(floor_div(start, DAY), floor_div(end - 1, DAY))
    return (
        clicks.withColumn("day", explode(days))
        .select("uid", "day", "ads_id", inline(boundaries))
        .groupBy("uid", "day", "ads_id", "second")
        .agg(F.sum("change").alias("change"))
    )


def attribute_linear(
    clicks: DataFrame, actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Compute credit per ad, splitting each order equally among clicks within ``lookback_seconds``.

    A sweep line over each user's day tracks the number of open attribution windows, along with
    cumulative sums of orders and of credit per click. A click's credit is the difference in these
    sums between its window's two boundaries. The sweep sees at most one row per second regardless
    of the user's traffic; the per-ad boundaries stay distributed across tasks and join to the sums.
    """
    orders = _count_orders_per_second(actions).withColumn(
        "day", floor_div("second", DAY)
    )
    boundaries = _attribution_window_boundaries(clicks, lookback_seconds)
    join_keys = ["uid", "day", "second"]
    ad_window = Window.partitionBy("uid", "day", "ads_id").orderBy("second")
    user_window = Window.partitionBy("uid", "day").orderBy("second")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    change = col("change")
    active_ad_clicks = F.sum(change).over(ad_window)
    ad_change = (active_ad_clicks > 0).cast("int") - (active_ad_clicks > change).cast(
        "int"
    )
    cumulative_sums = (
        union_all([boundaries, orders])
        .groupBy(*join_keys)
        .agg(F.sum("change").alias("change"), F.sum("orders").alias("orders"))
        .withColumn("share", try_divide("orders", F.sum(change).over(user_window)))
        .select(
            *join_keys,
            F.sum("orders").over(preceding_window),
            F.sum("share").over(preceding_window),
        )
        .toDF(*join_keys, "orders_so_far", "shares_so_far")
        .fillna(0, ["orders_so_far", "shares_so_far"])
    )
    return (
        boundaries.withColumn("ad_change", ad_change)
        .join(cumulative_sums.repartition(*join_keys), join_keys)
        .groupBy("ads_id")
        .agg(
            F.sum(-change * col("shares_so_far")).alias("credit"),
            F.sum(-change * col("orders_so_far")).alias("touch_count"),
            F.sum(-col("ad_change") * col("orders_so_far")).alias("assisted_orders"),
        )
        .where(col("touch_count") > 0)
    )


def ad_linear_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Report credit per ad using linear attribution with a 24-hour lookback window."""
    return attribute_linear(
        read_clicks(spark, source), read_table(spark, source, ACTIONS)
    )
