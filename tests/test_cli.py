"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support import assert_matches_sql
from tillstar import cli


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _name: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in [
        [],
        *(
            [function.__name__.replace("_", "-")]
            for function in cli.discover_commands()
        ),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0
        assert (
            "--output" if command else "run-sales-to-churn"
        ) in capsys.readouterr().out


def test_options_match_function_signature():
    argv = "revenue-for-date-range --source in --target out --first 2024-02-01".split()
    args = vars(cli.build_parser().parse_args(argv))
    assert args["first"] == date(2024, 2, 1) and "last" not in args


def test_job_requires_target(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["enrich-sales", "--source", "in"])
    assert "--target" in capsys.readouterr().err


def test_report_is_printed_and_written(spark, run, odd, tmp_path, capsys):
    run("top-stores", "--source", odd, "--k", 3, "--output", tmp_path / "out")
    assert "total_net_revenue" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_stream_respects_files_per_batch(spark, run, odd, target, tmp_path):
    output = tmp_path / "out"
    path_args = ("--source", odd, "--target", target, "--output", output)
    run("stream-daily-revenue", *path_args, "--files-per-batch", 2)
    assert_matches_sql(spark.read.parquet(str(output)), "daily_sales_and_revenue", odd)
    assert len(list(tmp_path.glob("warehouse/_checkpoints/*/commits/[0-9]"))) == 2
