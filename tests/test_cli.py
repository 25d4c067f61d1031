"""End-to-end CLI tests, from an empty directory to a validated and published warehouse."""

import pytest

from tests.support import make_dataframe, values
from tillhouse.cli import COMMANDS, main
from tillhouse.sources.publication import open_publication
from tillhouse.sources.snapshot import FEED_FILES_SCHEMA, Snapshot


def run(command, **options):
    main([command, *(f"--{name}={value}" for name, value in options.items())])


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"tillhouse {command}" in capsys.readouterr().out


def test_initial_nightly_load_passes_all_quality_checks(
    spark, sample_snapshot, warehouse, tmp_path
):
    source_path = tmp_path / "source"
    deliveries_df = Snapshot(spark, sample_snapshot)["feed_files"]
    no_response_df = make_dataframe(
        spark, [{"delivery_id": -1, "file_name": "lost.csv"}], FEED_FILES_SCHEMA
    )
    deliveries_df.union(no_response_df).write.parquet(str(source_path))
    folders = {name: tmp_path / name for name in ("landing", "archive", "warehouse")}
    with pytest.raises(SystemExit, match="downloads failed"):
        run("nightly", source=source_path, **folders)
    run("check", warehouse=folders["warehouse"], output=tmp_path / "checks")

    def read_check_results(name):
        return open_publication(spark, tmp_path / "checks" / name).read()

    assert (
        warehouse["fact_sales"].read().count()
        == warehouse["nds_sales"].read().count()
        > 0
    )
    for name in ("orphans", "stranded_sales", "invoice_issues", "log_mismatches"):
        assert read_check_results(name).isEmpty()
    assert all(values(read_check_results("constraints"), "passed"))
    assert all(values(read_check_results("daily_totals"), "balanced"))


def test_query_prints_results_or_writes_parquet(
    spark, sample_snapshot, tmp_path, capsys
):
    run("query", name="load_daily_health", snapshot=sample_snapshot)
    assert "mean_seconds" in capsys.readouterr().out
    run(
        "query",
        name="load_daily_health",
        snapshot=sample_snapshot,
        output=tmp_path / "out",
    )
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
