"""Test the streaming ad jobs on small inputs with hand-computed results."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.errors import StreamingQueryException

from footfall.sinks.key_value import KeyValueMirror
from footfall.sources.ad_log import from_kafka_messages, parse_clicks, with_clock_ticks
from footfall.sources.schemas import AD_LOG
from footfall.sources.tables import enforce_schema, stream_table
from footfall.streaming.ad_totals import FinalizedDailyTotalsJob
from footfall.streaming.bans import Blacklist, BlacklistFilterJob, request_bans
from footfall.streaming.ingest import IngestJob, consume_from_latest
from footfall.streaming.moderation import ModeratedFilterJob
from footfall.streaming.realtime import RealtimeJob
from tests.comparing import assert_rows, collect_sorted_rows
from tests.rows import at, append_stream_file, make_df, line, make_log_records

# With a threshold of 2, user 1's third click triggers a ban but is kept; the fourth is dropped.
BATCHES = [
    make_log_records(
        (-60, line(-60_000)),
        (-59, line(-59_000)),
        (-58, line(-58_000, uid=2, city="b")),
        (-57, line(-57_000, uid=2, city="b") + " extra"),
    ),
    make_log_records((-50, line(-50_000)), (1, line(1000, uid=2, city="b"))),
    make_log_records(
        (2, line(2000, ad=2)), (3, line(-56_000, uid=3, ad=2, city="b")), (4, "oops")
    ),
]


def read_serving_store(job: RealtimeJob) -> dict[str, dict]:
    store = {}
    for key, field, value in collect_sorted_rows(job.result()):
        store.setdefault(key, {})[field] = value
    return store


def test_running_job_bans_users_and_filters_clicks_incrementally(spark, tmp_path):
    append_stream_file(tmp_path, AD_LOG, [])
    job = RealtimeJob(spark, str(tmp_path / "job"), gate=True, threshold=2)
    query = job.start(stream_table(spark, str(tmp_path), AD_LOG), interval="0 seconds")
    snapshots = []
    try:
        for batch in BATCHES:
            append_stream_file(tmp_path, AD_LOG, batch)
            query.processAllAvailable()
            snapshots.append(read_serving_store(job))
    finally:
        query.stop()

    assert ["blacklist" in store for store in snapshots] == [False, True, True]
    assert snapshots[-1] == {
        "UserAdsCount": {
            "1:2018-12-23:1": "3",
            "1:2018-12-24:2": "1",
            "2:2018-12-23:1": "2",
            "2:2018-12-24:1": "1",
            "3:2018-12-23:2": "1",
        },
        "blacklist": {"1": None},
        "date:area:city:ads": {
            "2018-12-23:N:a:1": "3",
            "2018-12-23:N:b:1": "2",
            "2018-12-23:N:b:2": "1",
            "2018-12-24:N:b:1": "1",
        },
        "top3_ads_per_day:2018-12-23": {"N": '{"1":5,"2":1}'},
        "top3_ads_per_day:2018-12-24": {"N": '{"1":1}'},
        "last_hour_ads_click": {"1": '{"00:00":1,"23:59":5}', "2": '{"23:59":1}'},
    }
    assert_rows(job.quarantine.read().select("value", "status"), [("oops", "short")])


def test_day_and_minute_buckets_use_job_time_zone(spark, tmp_path):
    append_stream_file(tmp_path, AD_LOG, sum(BATCHES, []))
    job = RealtimeJob(spark, str(tmp_path / "job"), threshold=2, zone="Asia/Shanghai")
    job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))
    store = read_serving_store(job)
    assert store["blacklist"] == {"1": None, "2": None}
    assert store["top3_ads_per_day:2018-12-24"] == {"N": '{"1":6,"2":2}'}
    assert store["last_hour_ads_click"]["1"] == '{"07:59":5,"08:00":1}'


def test_key_value_mirror_matches_serving_store(spark, tmp_path):
    command_log = tmp_path / "commands.jsonl"

    class RecordingClient:
        def pipeline(self, transaction):
            return self

        def __getattr__(self, command):
            def record(*args):
                with command_log.open("a") as file:
                    file.write(json.dumps([command, *args]) + "\n")

            return record

    mirror = KeyValueMirror(RecordingClient, commands_per_trip=2)
    prior_bans = make_df(spark, "uid string", [("7",), ("8",)])
    job = RealtimeJob(
        spark, str(tmp_path / "job"), prior_bans, threshold=2, mirror=mirror
    )
    for batch in (sum(BATCHES, []), make_log_records((3610, line(3_610_000, ad=2)))):
        append_stream_file(tmp_path, AD_LOG, batch)
        job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))

    server_state = {}
    for command, *args in map(json.loads, command_log.read_text().splitlines()):
        if command in ("hset", "sadd"):
            key, field, value, *_ = *args, None
            server_state.setdefault(key, {})[field] = value
        elif command == "hdel":
            del server_state[args[0]][args[1]]
    assert server_state == read_serving_store(job)
    assert server_state["last_hour_ads_click"] == {"2": '{"01:00":1}'}


def test_strict_ingest_fails_on_malformed_line_without_partial_write(spark, tmp_path):
    job = IngestJob(spark, str(tmp_path / "job"), strict=True)
    append_stream_file(tmp_path, AD_LOG, BATCHES[0])
    job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))
    append_stream_file(tmp_path, AD_LOG, BATCHES[2])
    with pytest.raises(
        StreamingQueryException, match=r"line \(short\) in partition 0 at offset 2"
    ):
        job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))
    assert job.result().count() == len(BATCHES[0])


def test_daily_totals_finalize_at_1am_regardless_of_event_time(spark, tmp_path):
    far_future = 10**11
    append_stream_file(
        tmp_path,
        AD_LOG,
        make_log_records((0, line(far_future)), (3599.999, line(-1)), (3600, line(-1))),
    )
    job = FinalizedDailyTotalsJob(spark, str(tmp_path / "job"))
    totals = job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))
    assert_rows(
        totals, [(at(-1).date(), 1, 1, 1), (at(far_future / 1000).date(), 1, 1, 0)]
    )
    assert_rows(job.late_clicks.read().select("log_offset"), [(2,)])


@pytest.mark.parametrize(
    "backlog, expected", [(2, (0, 2, 4, 3, 2)), (0, (0, 0, 4, 5, 4))]
)
def test_consumer_skips_backlog_only_on_first_start(spark, tmp_path, backlog, expected):
    records = make_log_records(
        (0, line()), (5, line()), (5, line()), (6, None), (7, line())
    )
    new_partition_record = {**records[-1], "log_partition": 1}
    for batch in (
        records[:backlog],
        records[backlog:3],
        [*records[3:], new_partition_record],
    ):
        append_stream_file(tmp_path, AD_LOG, batch)
        consumed = consume_from_latest(spark, str(tmp_path), str(tmp_path / "job"))
    assert_rows(consumed, [expected, (1, 4, 4, 1, 1)])


def test_converts_kafka_messages_to_log_records(spark):
    schema = "value binary, partition int, offset long, timestamp timestamp"
    messages = make_df(spark, schema, [(line(area="南").encode(), 2, 7, at(1))])
    clicks = parse_clicks(enforce_schema(from_kafka_messages(messages), AD_LOG))
    parsed = clicks.select("log_partition", "log_offset", "arrived_at", "area")
    assert_rows(parsed, [(2, 7, at(1), "南")])


def test_clock_ticks_advance_last_hour_window_when_source_is_idle(spark, tmp_path):
    append_stream_file(tmp_path, AD_LOG, BATCHES[0])
    job = RealtimeJob(spark, str(tmp_path / "job"))
    query = job.start(
        with_clock_ticks(stream_table(spark, str(tmp_path), AD_LOG)),
        interval="1 second",
    )
    deadline = time.monotonic() + 120
    while len(query.recentProgress) < 2 and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    store = read_serving_store(job)
    assert "UserAdsCount" in store and "last_hour_ads_click" not in store
    assert job.quarantine.read().isEmpty()


def test_moderators_ban_and_unban_between_batches(spark, tmp_path):
    def append_and_run(*arrivals):
        append_stream_file(tmp_path, AD_LOG, make_log_records(*arrivals))
        job = ModeratedFilterJob(spark, str(tmp_path / "job"), threshold=1)
        return job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))

    append_and_run((0, line()), (1, line()), (5, line()), (6, line(uid=2)))
    moderator = ModeratedFilterJob(spark, str(tmp_path / "job"))
    moderator.edit(make_df(spark, "user_id long", [(1,)]), banned=False)
    moderator.edit(make_df(spark, "user_id long", [(2,)]), banned=True)
    # User 1's clicks are dropped until their time slot ends. The next passes and triggers a new ban.
    counts = append_and_run(
        (9, line()), (10, line()), (11, line(uid=2, ad=2)), (15, line())
    )
    assert_rows(counts, [(1, 3, 3, True), (2, 1, 1, True)])


def test_running_job_applies_external_ban_requests(spark, tmp_path):
    append_stream_file(
        tmp_path, AD_LOG, make_log_records((0, line()), (1, line(uid=2)))
    )
    job = RealtimeJob(spark, str(tmp_path / "job"), gate=True, threshold=1)
    query = job.start(stream_table(spark, str(tmp_path), AD_LOG), interval="0 seconds")
    try:
        query.processAllAvailable()
        request_bans(
            make_df(spark, "uid long", [(2,), (2,), (9,), (None,)]), job.folder
        )
        # Both users exceed the threshold, but only user 1's click passes the blacklist filter.
        append_stream_file(
            tmp_path, AD_LOG, make_log_records((10, line()), (11, line(uid=2)))
        )
        query.processAllAvailable()
    finally:
        query.stop()
    members = job.blacklist.members.read().select("member", "was_prior")
    assert_rows(members, [("1", False), ("2", True), ("9", True)])
    assert read_serving_store(job)["date:area:city:ads"] == {"2018-12-24:N:a:1": "3"}


def test_prior_bans_added_between_runs_apply_after_restart(spark, tmp_path):
    for second, banned_uids in ((0, ["1"]), (10, ["1", "2"])):
        append_stream_file(
            tmp_path,
            AD_LOG,
            make_log_records(*((second, line(uid=uid)) for uid in (1, 2, 3))),
        )
        prior_bans = make_df(spark, "uid string", [(uid,) for uid in banned_uids])
        job = BlacklistFilterJob(spark, str(tmp_path / "job"), prior_bans)
        accepted_clicks = job.catch_up(stream_table(spark, str(tmp_path), AD_LOG))
    assert_rows(accepted_clicks.select("uid"), [(2,), (3,), (3,)])


def test_ban_request_before_batch_replay_is_not_lost(spark, tmp_path):
    blacklist = Blacklist(spark, str(tmp_path), prior_bans=None, threshold=1)
    empty_totals = blacklist.counts.read()
    blacklist.update(0, empty_totals)
    request_bans(make_df(spark, "uid long", [(5,)]), str(tmp_path))
    for batch_id, expected in ((0, []), (1, [("5",)]), (2, [])):
        blacklist.update(batch_id, empty_totals)
        assert_rows(blacklist.members.changes(batch_id).select("member"), expected)
