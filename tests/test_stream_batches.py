"""Test that job output is unaffected by batch sizes, restarts, crashes and table compaction."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from inspect import signature
from itertools import count, pairwise
from pathlib import Path
from tempfile import mkdtemp

import pytest
from pyspark.errors import StreamingQueryException

from footfall.definitions import load_sql_definition, with_shared_ctes
from footfall.sinks import folders
from footfall.sinks.keyed import KeyedTable
from footfall.sources.schemas import ACTIONS, AD_LOG, PRIOR_BANS, USERS
from footfall.sources.tables import read_table, stream_table
from footfall.streaming.ad_totals import AudienceJob, FinalizedDailyTotalsJob, TopAdsJob
from footfall.streaming.ad_windows import BusiestHourJob, LastHourJob
from footfall.streaming.bans import BlacklistJob, BlacklistFilterJob, UserAdCountsJob
from footfall.streaming.clickers import (
    ClickRunsJob,
    HeavyClickersJob,
    approx_heavy_ad_clickers,
)
from footfall.streaming.clickstream import ConversionJob, TopCategoriesJob
from footfall.streaming.expiring_bans import ExpiringBansJob, stream_expiring_bans
from footfall.streaming.follow_ups import AbandonedOrdersJob, LandingsJob
from footfall.streaming.ingest import DedupJob, IngestJob
from footfall.streaming.realtime import RealtimeJob
from footfall.workspace import run_concurrently
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.messy_shop import messy_tables
from tests.rows import append_stream_file

# Batch boundaries as fractions of the input. One batch is empty and several boundaries split bursts.
BATCH_BOUNDARIES = [0, 0.2, 0.2, 0.45, 0.72, 1]
CRASHING_BATCH = 3

# Jobs in a group run concurrently. Each is keyed by the SQL query that defines its expected result.
JOB_GROUPS = {
    "ingest and bans": {
        "ad_log_ingest": IngestJob,
        "stream_ad_dedup": DedupJob,
        "ad_blacklist": BlacklistJob,
        "gated_ad_clicks": BlacklistFilterJob,
        "stream_ad_click_runs": ClickRunsJob,
    },
    "totals and windows": {
        "top_ads_per_area": TopAdsJob,
        "daily_ad_clicks_closed_days": FinalizedDailyTotalsJob,
        "stream_ad_audience": AudienceJob,
        "last_hour_ad_clicks": LastHourJob,
        "ad_busiest_hour": BusiestHourJob,
    },
    "clickstream": {
        "stream_ad_landings": LandingsJob,
        "stream_top_categories": TopCategoriesJob,
        "stream_page_conversion": ConversionJob,
        "stream_abandoned_orders": AbandonedOrdersJob,
    },
    "realtime": {
        "user_ad_counts": UserAdCountsJob,
        "ad_realtime_job": RealtimeJob,
        "ad_realtime_gated_job": partial(RealtimeJob, gate=True),
    },
}
PARAMETER_TO_TABLE = {
    "records": AD_LOG,
    "actions": ACTIONS,
    "prior_bans": PRIOR_BANS,
    "users": USERS,
}


def get_input_tables(func) -> dict[str, str]:
    param_names = signature(func).parameters
    return {
        name: PARAMETER_TO_TABLE[name]
        for name in param_names
        if name in PARAMETER_TO_TABLE
    }


@pytest.fixture
def rough_run(spark, messy_shop, tmp_path, monkeypatch):
    """Run a job on the messy dataset, restarting for every batch and crashing once after a write."""
    publish = folders.publish
    crash_write_counters = {}

    def publish_or_crash(df, path, *args):
        write_counter = crash_write_counters.get(path.partition("/job/")[0])
        if write_counter is None:
            return publish(df, path, *args)
        if next(write_counter) == 0:
            publish(df, path, *args)
        raise OSError("simulated crash")

    monkeypatch.setattr(folders, "publish", publish_or_crash)
    monkeypatch.setattr(KeyedTable, "SETTLE_AFTER", 2)

    def run(make_job):
        run_dir = mkdtemp(dir=tmp_path)
        static_tables = {
            name: read_table(spark, messy_shop, table)
            for name, table in get_input_tables(make_job).items()
        }
        for batch_id, (start, end) in enumerate(pairwise(BATCH_BOUNDARIES)):
            job = make_job(spark, folder=f"{run_dir}/job", **static_tables)
            streams = []
            for table in get_input_tables(job.transform).values():
                rows = messy_tables()[table]
                append_stream_file(
                    Path(run_dir),
                    table,
                    rows[int(start * len(rows)) : int(end * len(rows))],
                )
                streams.append(stream_table(spark, run_dir, table))
            if batch_id == CRASHING_BATCH:
                crash_write_counters[run_dir] = count()
                with pytest.raises(StreamingQueryException, match="simulated crash"):
                    job.catch_up(*streams)
                del crash_write_counters[run_dir]
            else:
                job.catch_up(*streams)
        return job.result()

    return run


@pytest.mark.parametrize("group", JOB_GROUPS)
def test_jobs_match_sql_definitions_after_crash_recovery(
    spark, rough_run, messy_shop, subtests, group
):
    jobs = JOB_GROUPS[group]
    results = run_concurrently(
        spark, *(partial(rough_run, job) for job in jobs.values())
    )
    for name, result in zip(jobs, results):
        with subtests.test(name):
            assert_matches_sql(result, messy_shop, load_sql_definition(name))


def clicks_in_arrival_order(source: str) -> list[dict]:
    sql = """SELECT uid, ads_id, click_date, make_timestamp(arrived_us) AS arrived
             FROM ad_clicks ORDER BY arrived_us, log_partition, log_offset"""
    return run_sql(source, with_shared_ctes(sql)).to_pylist()


def simulate_expiring_bans(source: str, threshold: int, seconds: int) -> list[tuple]:
    counts = defaultdict(Counter)
    bans = defaultdict(list)
    for click in clicks_in_arrival_order(source):
        uid = click["uid"]
        key = (click["ads_id"], click["click_date"])
        if bans[uid] and click["arrived"] < bans[uid][-1][1] + timedelta(
            seconds=seconds
        ):
            bans[uid][-1][3] += 1
            continue
        counts[uid][key] += 1
        if counts[uid][key] > threshold:
            counts[uid].clear()
            bans[uid].append([uid, click["arrived"], click["ads_id"], 0])
    return [tuple(ban) for user_bans in bans.values() for ban in user_bans]


@pytest.mark.parametrize("shop", ["messy_shop", "small_shop"])
def test_expiring_bans_match_reference_implementation(spark, request, shop):
    source = request.getfixturevalue(shop)
    assert_rows(
        stream_expiring_bans(spark, source), simulate_expiring_bans(source, 100, 86_400)
    )


def test_expiring_bans_match_reference_after_crash_recovery(rough_run, messy_shop):
    expected = simulate_expiring_bans(messy_shop, threshold=4, seconds=20_000)
    assert max(Counter(ban[0] for ban in expected).values()) >= 3
    assert_rows(
        rough_run(partial(ExpiringBansJob, threshold=4, ban_seconds=20_000)), expected
    )


def assert_heavy_clickers(result, source: str, one_in: int) -> None:
    exact_counts = Counter(click["uid"] for click in clicks_in_arrival_order(source))
    threshold = exact_counts.total() / one_in
    reported = collect_sorted_rows(result)
    assert (
        {uid for uid, _, _ in reported}
        >= {uid for uid in exact_counts if exact_counts[uid] >= threshold}
        != set()
    )
    for uid, estimate, total in reported:
        assert exact_counts[uid] >= threshold / 2 >= abs(estimate - exact_counts[uid])
        assert total == exact_counts.total()


def test_heavy_clicker_estimates_are_within_error_bounds(spark, large_shop):
    assert_heavy_clickers(approx_heavy_ad_clickers(spark, large_shop), large_shop, 1000)


def test_heavy_clickers_with_few_counters_after_crash_recovery(rough_run, messy_shop):
    assert_heavy_clickers(rough_run(partial(HeavyClickersJob, one_in=4)), messy_shop, 4)
