"""Recurring batch reports. Each run appends them to a report store under a new task id.

If ``store`` is omitted, a run writes to a new directory under the cluster's shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.operators.frames import union_all
from footfall.plans.categories import (
    COUNT_COLUMNS,
    busiest_sessions,
    count_categories,
    hottest_categories,
)
from footfall.plans.conversion import flow_conversion
from footfall.plans.regions import enrich_top_products
from footfall.plans.selection import read_weighted_actions
from footfall.sinks.reports import (
    ParquetReports,
    ReportStore,
    new_task_id,
    with_task_id,
)
from footfall.sources.conditions import STANDARD_CONDITIONS, Conditions
from footfall.sources.schemas import ACTIONS, CITIES, PRODUCTS
from footfall.sources.tables import read_tables
from footfall.workspace import materialize, run_concurrently

# Names of the report tables that dashboards read.
CATEGORY_TABLE = "category_top10"
SESSION_TABLE = "top10_session_per_top10_cid"
CONVERSION_TABLE = "page_convert_ratio"
AREA_TABLE = "area_count_info"


def _append_report(
    store: ReportStore | None, table: str, report: DataFrame
) -> DataFrame:
    return (store or ParquetReports(report.sparkSession)).append(table, report)


def _get_top_categories(actions: DataFrame) -> DataFrame:
    return hottest_categories(count_categories(actions, weight="weight"))


def top_categories(
    spark: SparkSession,
    source: str,
    conditions: Conditions = STANDARD_CONDITIONS,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Write and return the top ten categories, ranked by clicks, then orders, then payments."""
    report = _get_top_categories(read_weighted_actions(spark, source, conditions))
    return _append_report(store, CATEGORY_TABLE, with_task_id(report, task_id))


def top_sessions_per_category(
    spark: SparkSession,
    source: str,
    conditions: Conditions = STANDARD_CONDITIONS,
    store: ReportStore | None = None,
    task_id: str | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Write and return the ten most active sessions for each top (or given) category."""
    actions = read_weighted_actions(spark, source, conditions)
    report = busiest_sessions(
        actions, _get_top_categories(actions) if categories is None else categories
    )
    return _append_report(store, SESSION_TABLE, with_task_id(report, task_id))


def page_conversion(
    spark: SparkSession,
    source: str,
    conditions: Conditions = STANDARD_CONDITIONS,
    store: ReportStore | None = None,
    task_id: str | None = None,
) -> DataFrame:
    """Write and return the conversion rates between consecutive pages of the target flow."""
    rates = flow_conversion(
        read_weighted_actions(spark, source, conditions), conditions
    )
    report = materialize(with_task_id(rates.drop("source_ratio"), task_id))
    _append_report(
        store, CONVERSION_TABLE, report.select("task_id", "page_jump", "ratio")
    )
    return report


def top_products_per_area(
    spark: SparkSession, source: str, store: ReportStore | None = None
) -> DataFrame:
    """Write and return the three most clicked products per area, with a city breakdown."""
    report = enrich_top_products(*read_tables(spark, source, ACTIONS, CITIES, PRODUCTS))
    return _append_report(store, AREA_TABLE, report)


def offline_reports_job(
    spark: SparkSession,
    source: str,
    conditions: Conditions | str = STANDARD_CONDITIONS,
    store: ReportStore | None = None,
) -> DataFrame:
    """Write the category, session and conversion reports and return the rows from this run.

    ``conditions`` may be a JSON string. Each report scans only the few columns it needs, which is
    cheaper than caching the filtered actions for all three.
    """
    if isinstance(conditions, str):
        conditions = Conditions.from_json(spark, conditions)
    store, task_id = store or ParquetReports(spark), new_task_id()
    report_args = (spark, source, conditions, store, task_id)
    run_concurrently(
        spark,
        lambda: top_sessions_per_category(
            *report_args, categories=top_categories(*report_args)
        ),
        lambda: page_conversion(*report_args),
    )

    def read_report(table: str, item_col: str) -> DataFrame:
        label_cols = {"report": lit(table), "item": col(item_col).cast("string")}
        return store.read(table, task_id).withColumns(label_cols).drop(item_col)

    item_cols = {
        CATEGORY_TABLE: "cid",
        SESSION_TABLE: "cid",
        CONVERSION_TABLE: "page_jump",
    }
    combined = union_all(
        read_report(table, item_col) for table, item_col in item_cols.items()
    )
    return combined.select(
        "report", "task_id", "item", "session_id", *COUNT_COLUMNS, "ratio"
    )
