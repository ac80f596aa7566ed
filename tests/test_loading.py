"""Tests for jobs that load, clean and merge tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.definitions import load_sql_definition
from footfall.jobs.cleaning import action_validation, write_typed_actions
from footfall.jobs.warehouse import load_tables, warehouse_load
from footfall.plans.selection import filtered_actions
from footfall.sources.schemas import ACTIONS
from footfall.sources.tables import SchemaMismatch
from footfall.streaming.clickstream import stream_top_categories
from tests.comparing import assert_matches_sql, assert_rows
from tests.rows import make_action, at, make_table_df, write_source


def test_reload_overwrites_tables_and_queries_read_new_data(
    spark, small_shop, messy_shop
):
    load_tables(spark, small_shop, "shop")
    profile = warehouse_load(spark, messy_shop, "shop")
    assert_matches_sql(profile, messy_shop, load_sql_definition("warehouse_load"))
    for query in (filtered_actions, stream_top_categories):
        assert_matches_sql(
            query(spark, "catalog:shop"),
            messy_shop,
            load_sql_definition(query.__name__),
        )


def test_schema_mismatch_fails_load_before_any_write(spark, tmp_path):
    source = write_source(tmp_path)
    pq.write_table(
        pa.table({"city_id": ["1"], "area": ["N"]}), tmp_path / "city_info.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="city_id should be bigint.*city_name .* missing"
    ):
        load_tables(spark, source, "untouched")
    assert not spark.catalog.databaseExists("untouched")


def test_quarantine_lists_all_failed_validation_rules(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        user_visit_action=[
            make_action(),
            make_action(session_id="", pay_product_ids="1,", city_id=2),
        ],
        user_info=[{"user_id": 1}] * 2,
        city_info=[{"city_id": 1}],
    )
    action_validation(spark, source, f"{tmp_path}/checked")
    assert spark.read.parquet(f"{tmp_path}/checked/verdict=accepted").count() == 1
    quarantined = spark.read.parquet(f"{tmp_path}/checked/verdict=quarantined")
    assert_rows(
        quarantined.select("broken_rules"),
        [(["no_session", "bad_list", "unknown_city"],)],
    )


def test_rerun_overwrites_only_affected_date_partitions(spark, tmp_path):
    invalid_row = make_action(0, action_time="soon")
    for rows in (
        [make_action(-1), make_action(0), invalid_row],
        [make_action(5), make_action(5), invalid_row, invalid_row],
    ):
        stored = write_typed_actions(make_table_df(spark, ACTIONS, rows), str(tmp_path))
    assert_rows(stored.select("action_time"), [(at(-1),), (at(5),)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("action_time"), [("soon",)]
    )


def test_report_fails_when_parquet_source_is_missing_a_column(spark, tmp_path):
    source = write_source(tmp_path)
    pq.write_table(pa.table({"user_id": [1]}), tmp_path / "user_info.parquet")
    with pytest.raises(SchemaMismatch, match="age should be int but is missing"):
        filtered_actions(spark, source)
