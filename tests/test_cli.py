"""Tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from fleetlake import cli
from fleetlake.catalog import all_jobs


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_docstring_and_subcommand():
    parser = cli.build_parser()
    for name, job in all_jobs().items():
        assert job.__doc__ and parser.parse_args([name, "data"]).job is job


def test_options_are_parsed_using_job_parameter_types():
    parse = cli.build_parser().parse_args
    args = parse(
        "snapshot_backup data --tables app_logs orders --retention-days 3 --dry-run".split()
    )
    assert (args.tables, args.retention_days, args.dry_run) == (
        ["app_logs", "orders"],
        3,
        True,
    )
    assert parse(
        "point_in_time_restore data --recovery-time 2025-03-26T12:00".split()
    ).recovery_time == datetime(2025, 3, 26, 12)
    assert parse("sessions_by_subnet data --prefixes 16".split()).prefixes == [16]
    assert (
        parse("session_monitor_stream data --every-seconds 5".split()).every_seconds
        == 5
    )


def test_result_is_printed_or_saved(awkward, tmp_path, capsys):
    cli.main(["sessions_by_subnet", awkward, "--prefixes", "12"])
    assert "10.0.0.0/12" in capsys.readouterr().out
    cli.main(
        [
            "vehicle_geofence_stream",
            awkward,
            "--files-per-batch",
            "1",
            "--save-to",
            str(tmp_path / "result"),
        ]
    )
    assert "in_fence" in pq.read_table(tmp_path / "result").column_names
