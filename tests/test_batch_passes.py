"""Tests that filtering jobs compute shared results once per batch and write the correct output."""

from __future__ import annotations

import pytest

from footfall.sinks import folders
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import stream_table
from footfall.streaming.moderation import ModeratedFilterJob
from footfall.streaming.realtime import RealtimeJob
from tests.comparing import assert_rows
from tests.rows import at, append_stream_file, make_df, line, make_log_records


@pytest.fixture
def writes(monkeypatch) -> dict:
    """Record the batch scan count and input files for each output path a job writes."""
    publish, write_stats = folders.publish, {}

    def record_and_publish(df, path, *args):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaf_columns = (
            leaves.apply(i).schema().fieldNames() for i in range(leaves.size())
        )
        scan_count = sum("arrived_at" in list(names) for names in leaf_columns)
        write_stats[path.partition("/job/")[2]] = scan_count, df.inputFiles()
        return publish(df, path, *args)

    monkeypatch.setattr(folders, "publish", record_and_publish)
    return write_stats


def run_batches(job, source_dir, *batches):
    for batch in batches:
        append_stream_file(source_dir, AD_LOG, batch)
        job.catch_up(stream_table(job.spark, str(source_dir), AD_LOG))
    return job.result()


def test_ad_views_do_not_rescan_batch_or_reread_its_totals(spark, tmp_path, writes):
    job = RealtimeJob(spark, str(tmp_path / "job"), gate=True, threshold=1)
    run_batches(
        job,
        tmp_path,
        make_log_records((0, line())),
        make_log_records((5, line()), (10, line())),
    )
    assert max(scan_count for scan_count, _ in writes.values()) == 1
    _, input_files = writes["top_ads/changes/batch=1"]
    assert input_files and not any(
        "daily_totals/changes/batch=1" in file for file in input_files
    )


def test_filtered_views_handle_duplicate_malformed_and_null_arrival_records(
    spark, tmp_path
):
    prior_bans = make_df(spark, "uid string", [("2",), (None,)])
    job = RealtimeJob(spark, str(tmp_path / "job"), prior_bans, gate=True)
    null_arrival = {"log_partition": 0, "log_offset": 9, "value": line(ad=2)}
    # The malformed lines are synthetic. Unlike a dropped click, they do not advance the window.
    malformed = make_log_records((9000, None), (9001, ""), (9002, "oops"))
    clicks = make_log_records(
        (9.999, line()), (10, line()), (10, line()), (3609, line(uid=2, ad=3))
    )
    store = run_batches(job, tmp_path, [null_arrival], malformed, clicks)
    expected = [
        ("date:area:city:ads", "2018-12-24:N:a:1", "3"),
        ("date:area:city:ads", "2018-12-24:N:a:2", "1"),
        ("top3_ads_per_day:2018-12-24", "N", '{"1":3,"2":1}'),
        ("last_hour_ads_click", "1", '{"00:00":2}'),
    ]
    assert_rows(store.where("store_key NOT IN ('UserAdsCount', 'blacklist')"), expected)
    assert job.quarantine.read().count() == 3


def test_last_hour_window_does_not_move_back_after_heartbeat(spark, tmp_path):
    job = RealtimeJob(spark, str(tmp_path / "job"), gate=True)
    heartbeat = {"arrived_at": at(7200)}
    run_batches(
        job, tmp_path, [heartbeat], make_log_records((3609, line()), (3610, line(ad=2)))
    )
    assert_rows(job.last_hour.view.read(), [(2, '{"00:00":1}', 1)])


def test_moderated_filter_computes_bans_once_for_dirty_batch(spark, tmp_path, writes):
    prior_bans = make_df(spark, "uid string", [("2",), ("2",), (None,)])
    job = ModeratedFilterJob(spark, str(tmp_path / "job"), prior_bans, threshold=1)
    null_arrival = {"log_partition": 0, "log_offset": 9, "value": line(uid=3)}
    # The malformed lines are synthetic.
    records = make_log_records(
        (0, line()), (0, line()), (5, line()), (5, line(uid=2)), (6, None), (7, "oops")
    )
    user_counts = run_batches(job, tmp_path, [*records, null_arrival])
    assert_rows(user_counts, [(1, 2, 1, True), (2, 0, 1, True), (3, 1, 0, False)])
    assert [
        writes[f"{table}/changes/batch=0"][0] for table in ("tallies", "joined")
    ] == [1, 0]
