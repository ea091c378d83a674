"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from millrace import cli
from tests.expected_sql import EXPECTED_SQL
from tests.support import collect_rows


def test_help_lists_every_job(capsys):
    assert set(EXPECTED_SQL) < set(cli.discover_jobs().values())
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    time_range_args = [
        "--first-as-of",
        "2024-01-05T10:00",
        "--last-as-of",
        "2024-01-05T11:00",
    ]
    sla_args = [
        "--levels",
        '{"user_changes": {"max_staleness_ms": 9000000000, "min_records_24h": 0}}',
    ]
    assert (
        cli.main(
            [
                "sla_check",
                tiny_dir,
                *time_range_args,
                *sla_args,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    statuses = collect_rows(
        spark.read.parquet(f"{tmp_path}/out"), "table_name", "status"
    )
    assert (
        statuses == [("payment_changes", "fail")] * 2 + [("user_changes", "pass")] * 2
    )


def test_strict_mode_failure_returns_nonzero_exit_code(spark, tiny_dir):
    assert cli.main(["payment_model_tests", tiny_dir, "--strict"]) == 1
