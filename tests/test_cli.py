import shlex

import pytest

from signalmill import cli
from tests.building import SMALL_LOG, measurements, write_log
from tests.comparing import assert_rows


@pytest.fixture
def command(spark, tmp_path):
    """Write a small log under ``tmp_path/logs`` and return a CLI runner that expands ``~`` to ``tmp_path``."""
    write_log(tmp_path / "logs/log.csv", SMALL_LOG)
    parser = cli.build_parser()
    return lambda line: cli.run_command(
        spark, parser.parse_args(shlex.split(line.replace("~", str(tmp_path))))
    )


def test_log_ingestion_and_lake_maintenance_end_to_end(spark, tmp_path, command):
    for attempt in ("first", "second"):
        command(f"publish --logs ~/logs --topic ~/topic --skipped ~/skipped-{attempt}")
        command(
            "stream --name kpis --topic ~/topic --lake ~/lake --work-folder ~/work --catch-up"
        )
    command("compact --table ~/lake/kpi-operator")
    command("--output ~/means roll-up --table ~/lake/kpi-operator --since 2024-01-01")
    means_df = spark.read.parquet(str(tmp_path / "means"))
    assert_rows(
        means_df.filter("operator = 'alpha'"), [("alpha", "08001", 4, 15.0, 6.0)]
    )

    measurements(spark, {}).write.parquet(str(tmp_path / "archive"))
    command(
        "backfill --table ~/lake/network-status --measurements ~/archive --since 2024-03-10 --until 2024-03-11"
    )
    command("retain --table ~/lake/network-status --daily ~/daily --cutoff 2024-03-11")
    command(
        "dashboard --lake ~/lake --table network-status --x status --y status_count --folder ~/page"
    )
    command("redrive --dead-letters ~/work/none/dead_letters --lake ~/lake")
    command("kpi-page --lake ~/lake --folder ~/kpis")
    command("--output ~/tables inventory --lake ~/lake")
    try:
        command(
            "sql --lake ~/lake --database cli --folder ~/answer --statement 'SELECT sum(n) AS n FROM kpi_operator'"
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), [(8,)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "page/bars")).select("x", "total"),
        [("up", 6.0), ("down", 2.0)],
    )
    assert [
        spark.read.parquet(str(tmp_path / name)).count() for name in ("daily", "tables")
    ] == [1, 2]


@pytest.mark.parametrize(
    ("kind", "rows"), [("running-kpis", 2), ("busiest-groups", 4), ("weak-signal", 2)]
)
def test_monitors_run_on_watched_directory(spark, tmp_path, command, kind, rows):
    measurements(spark, *[{"signal": 60.0}] * 5).write.parquet(
        str(tmp_path / "archive")
    )
    command(
        "watch-logs --name uploads --logs ~/logs --topic ~/topic --work-folder ~/work --catch-up"
    )
    command(
        f"monitor {kind} --name it --topic ~/topic --work-folder ~/work --history ~/archive --catch-up"
    )
    command(f"--output ~/results monitor-results {kind} --name it --work-folder ~/work")
    assert spark.read.parquet(str(tmp_path / "results")).count() == rows


def test_query_writes_result_to_output_directory(spark, tmp_path, command):
    measurements(spark, {}, {"signal": None}).write.parquet(
        str(tmp_path / "measurements.parquet")
    )
    command("query clean_measurements --data ~ --folder ~/clean")
    assert_rows(spark.read.parquet(str(tmp_path / "clean")), measurements(spark, {}))


def test_query_prints_result_without_output_directory(data_dir, command, capsys):
    command(f"query lake_inventory --data {data_dir}")
    assert "kpi-operator" in capsys.readouterr().out
