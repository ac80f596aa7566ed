"""Tests that each CLI command runs its job and stores the result."""

import os
import re
import subprocess
import sys
import uuid
from pathlib import Path

import pytest

from footfall.cli import main
from footfall.streaming.realtime import RealtimeJob


def test_reports_are_written_over_jdbc(spark, messy_shop, capsys):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    main(
        [
            "reports",
            messy_shop,
            "--jdbc-url",
            url,
            "--conditions",
            '{targetPageFlow:"3,4"}',
        ]
    )
    stdout = capsys.readouterr().out
    assert stdout.count("|category_top10") == 10
    assert stdout.count("|page_convert_ratio") == 1


def test_realtime_once_applies_requested_bans(spark, messy_shop, tmp_path):
    main(["ban", str(tmp_path), "424242", str(2**40)])
    main(
        [
            "realtime",
            messy_shop,
            str(tmp_path),
            "--gate",
            "--once",
            "--threshold",
            "1000000",
        ]
    )
    members = RealtimeJob(spark, str(tmp_path)).blacklist.members.read()
    assert {row.was_prior for row in members.collect()} == {True}
    assert {row.member for row in members.collect()} > {"424242", str(2**40)}


def test_query_runs_by_name(spark, messy_shop, tmp_path):
    output = f"{tmp_path}/funnel"
    main(
        [
            "query",
            messy_shop,
            "plans.conversion.ordered_page_funnel",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() == 7


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "anywhere", "plans.users.nothing"])
    assert "no query 'plans.users.nothing'" in capsys.readouterr().err


def test_load_reload_and_query_in_separate_processes(empty_shop, messy_shop, tmp_path):
    def run_cli(*args: str) -> str:
        env = {**os.environ, "PYTHONPATH": str(Path(__file__).parent.parent)}
        command = [sys.executable, "-m", "footfall", *args]
        return subprocess.check_output(
            command, cwd=tmp_path, env=env, text=True, timeout=300
        )

    run_cli("load", empty_shop, "shop")
    run_cli("load", messy_shop, "shop")
    assert "|true" in run_cli(
        "sql", "catalog:shop", "SELECT count(*) > 0 FROM user_visit_action"
    )
