"""Tests for the command-line interface."""

import pytest

from shopwatch.cli import build_parser, main
from shopwatch.jobs import JOBS
from shopwatch.sinks.tables import Table
from tests.support import T0, collect_rows


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_job_runs_with_cli_options(spark, tmp_path, capsys):
    (tmp_path / "actions.csv").write_text(
        f"1,5,1,pv,{T0}\n2,6,1,pv,{T0}\n3,6,1,pv,{T0 + 1}\n"
    )
    path_args = [str(tmp_path / "actions.csv"), "--output", str(tmp_path / "out")]
    options = [
        "--mode",
        "drain",
        "--input-format",
        "text",
        "--n",
        "1",
        "--slide",
        "1 hour",
    ]
    main(["hot-items", *path_args, *options, "--label"])
    assert (
        capsys.readouterr().out
        == "rankings> 2024-01-01 01:00:00\nNo1: item=6 views=2\n"
    )
    main(["compact", str(tmp_path / "out/rankings")])
    assert collect_rows(Table(spark, str(tmp_path / "out/rankings")).read()) == [
        (3600, 1, 6, 2)
    ]


def test_invalid_duration_exits_with_format_hint(spark, tmp_path, odd_shop):
    path_args = [str(odd_shop / "user_actions.parquet"), "--output", str(tmp_path)]
    with pytest.raises(SystemExit, match="such as '5 seconds'"):
        main(["page-views", *path_args, "--size", "1h"])


def test_lists_queries_and_writes_and_shows_results(spark, tmp_path, odd_shop, capsys):
    main(["list-queries"])
    assert "traffic_rollup: Views and exact visitors" in capsys.readouterr().out
    main(["query", "traffic_rollup", str(odd_shop), "--output", str(tmp_path)])
    main(["show", str(tmp_path), "--rows", "1"])
    assert "views_per_visitor" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nothing", str(odd_shop)])
