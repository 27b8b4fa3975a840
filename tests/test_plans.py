import logging

import pytest
from pyspark.errors import ParseException

from signalmill.plans import analyst_sql
from signalmill.plans.dashboard import refresh_all_dashboards, refresh_dashboard
from signalmill.plans.end_to_end import run_end_to_end
from signalmill.plans.exploration import explore_logs
from signalmill.plans.kpi_page import refresh_kpi_page
from signalmill.sources.parquet_tree import NoDataError
from tests.building import HEADER, SMALL_LOG, measurements, write_log
from tests.comparing import assert_rows, get_physical_plan


def test_exploration_profiles_raw_strings_before_casting(spark, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "signalmill"):
        report_df = explore_logs(
            spark, write_log(tmp_path / "log.csv", SMALL_LOG), str(tmp_path / "out")
        )
    assert "precission: string" in caplog.text and caplog.text.count("Row(") == 5
    cardinalities = {
        "network": 4.0,
        "operator": 5.0,
        "activity": 2.0,
        "description": 7.0,
    }
    expected_distinct = [
        ("distinct", name, None, n, None) for name, n in cardinalities.items()
    ]
    assert_rows(
        report_df.filter("section IN ('rows', 'distinct', 'joined')"),
        [
            ("rows", None, None, 10.0, None),
            ("joined", "alpha", None, 25.0, 5.0),
            *expected_distinct,
        ],
    )
    signal_stats_df = spark.read.parquet(str(tmp_path / "out/description")).filter(
        "column_name = 'signal'"
    )
    assert_rows(
        signal_stats_df.select("filled", "mean", "min_text", "max_text"),
        [(10, 146 / 9, "10", "weak")],
    )
    assert spark.read.parquet(str(tmp_path / "out/distinct_values")).count() == 11


def test_end_to_end_computes_kpis_from_logs(spark, tmp_path):
    kpis_df = run_end_to_end(
        spark,
        write_log(tmp_path / "log.csv", SMALL_LOG),
        str(tmp_path / "work"),
        "route",
    )
    means = {
        "signal": {"alpha": 15, "Alpha": 30, "beta": 5},
        "precision": {"alpha": 6, "Alpha": 6, "beta": 2},
    }
    counts = [("08001", "up", 2.0), ("08001", "down", 1.0), ("08002", "up", 1.0)]
    expected = [
        (kpi, name, None, None, mean)
        for kpi in means
        for name, mean in means[kpi].items()
    ]
    assert_rows(
        kpis_df, expected + [("status_count", None, *count) for count in counts]
    )
    assert spark.table("route.kpi_operator").count() == 3


def test_header_only_log_produces_no_kpis(spark, tmp_path):
    assert run_end_to_end(
        spark, write_log(tmp_path / "log.csv", [HEADER]), str(tmp_path / "work"), "bare"
    ).isEmpty()


def test_dashboard_refresh_picks_up_new_files(spark, tmp_path):
    def add_file(subdir, values):
        df = spark.createDataFrame(
            [("alpha", float(value)) for value in values],
            "operator STRING, level DOUBLE",
        )
        df.coalesce(1).write.parquet(str(tmp_path / "lake/levels" / subdir))

    add_file("hour=01", [1, 2, 3, 4])
    assert_rows(
        refresh_dashboard(
            spark, str(tmp_path / "lake"), "levels", "operator", "level"
        ).overview,
        [(4, 2)],
    )
    add_file("hour=02/deeper", [100, 5])
    refresh_dashboard(
        spark, str(tmp_path / "lake"), "levels", "operator", "level"
    ).write(str(tmp_path / "page"))
    expected = {
        "tables": [("levels",)],
        "overview": [(6, 2)],
        "column_sizes": [
            ("operator", "string", 6, 2, 6, 30, 0.0),
            ("level", "double", 6, 2, 6, 48, 0.0),
        ],
        "last_rows": [
            (row_number, "alpha", level)
            for row_number, level in enumerate([2.0, 3.0, 4.0, 100.0, 5.0], 1)
        ],
        "boxes": [("alpha", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)],
        "outliers": [("alpha", 100.0, -1.5, 8.5, "high")],
    }
    for panel, rows in expected.items():
        assert_rows(spark.read.parquet(str(tmp_path / "page" / panel)), rows)


def test_lenient_refresh_handles_corrupt_files_and_schema_drift(spark, tmp_path):
    for subdir, level in {"a": 1, "b": 2.5}.items():
        spark.createDataFrame([("alpha", level)], ["operator", "level"]).write.parquet(
            str(tmp_path / "t" / subdir)
        )
    # Simulate a corrupt Parquet file.
    (tmp_path / "t/broken.parquet").write_text("cut short")
    dashboard = refresh_dashboard(
        spark, str(tmp_path), "t", "operator", "level", lenient=True
    )
    assert_rows(dashboard.last_rows, [(1, "alpha", 1.0), (2, "alpha", 2.5)])


@pytest.mark.parametrize("table", ["bare", "absent"])
def test_dashboard_raises_for_empty_or_missing_table_directory(spark, tmp_path, table):
    (tmp_path / "bare").mkdir()
    with pytest.raises(NoDataError, match=table):
        refresh_dashboard(spark, str(tmp_path), table, "x", "y")


def test_panels_do_not_rescan_source_files(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t"))
    panels = [
        df
        for df in vars(refresh_dashboard(spark, str(tmp_path), "t")).values()
        if df is not None
    ]
    assert len(panels) == 8 and not any(
        "Scan parquet" in get_physical_plan(df) for df in panels
    )


def test_refresh_all_dashboards_builds_applicable_panels_per_table(spark, tmp_path):
    text_df = spark.createDataFrame(
        [("b", None), ("a", None), ("b", None), ("a", None)], "word STRING, void STRING"
    )
    text_df.write.parquet(str(tmp_path / "lake/texts"))
    text_df.limit(0).write.parquet(str(tmp_path / "lake/rowless"))
    axes = {"texts": ("word", "word")}
    metrics_df = refresh_all_dashboards(
        spark, str(tmp_path / "lake"), str(tmp_path / "pages"), axes
    )
    column_stats = {
        "word": [(4.0, None), (2.0, None), (2.0, "a")],
        "void": [(0.0, None), (0.0, None), (None, None)],
    }
    expected = [
        ("texts", "describe", column, statistic, *values)
        for column in column_stats
        for statistic, values in zip(["count", "unique", "freq"], column_stats[column])
    ]
    expected += [
        ("texts", "overview", None, "rows", 4.0, None),
        ("texts", "overview", None, "columns", 2.0, None),
    ]
    expected += [
        ("texts", "notice", None, "no_chart", None, None),
        ("rowless", "notice", None, "no_data", None, None),
    ]
    assert_rows(metrics_df, expected)
    assert (
        "needs numbers in word"
        in spark.read.parquet(str(tmp_path / "pages/texts/notice")).first().reason
    )
    assert spark.read.parquet(str(tmp_path / "pages/texts/last_rows")).count() == 4


def test_kpi_page_handles_missing_column_and_table(spark, tmp_path):
    means = [("alpha", signal) for signal in (1.0, 2.0, 6.0, float("nan"))] + [
        ("beta", 5.0),
        ("gamma", float("inf")),
    ]
    df = spark.createDataFrame(means, "operator STRING, avg_signal_strength DOUBLE")
    df.coalesce(1).write.parquet(str(tmp_path / "lake/kpi-operator/any/depth"))
    page = refresh_kpi_page(spark, str(tmp_path / "lake")).write(str(tmp_path / "page"))
    assert_rows(page.signal_table, [("alpha", 3.0), ("beta", 5.0)])
    assert_rows(
        page.figures().select("category", "stored_rows"), [("alpha", 3), ("beta", 1)]
    )
    assert_rows(
        page.first_operator_rows,
        [(row_number, *row) for row_number, row in enumerate(means[:5], 1)],
    )
    assert page.precision_table.isEmpty() and page.status_table.isEmpty()


def test_sql_result_preserves_order_across_files(spark, tmp_path, many_blocks):
    statement = "SELECT id, repeat(';--', id) AS filler FROM range(200) ORDER BY id % 7, id DESC; -- a note"
    result_df = analyst_sql.run_statement(spark, statement, str(tmp_path / "answer"))
    assert len(result_df.inputFiles()) > 1
    assert [row.id for row in result_df.collect()] == sorted(
        range(200), key=lambda i: (i % 7, -i)
    )


def test_analyst_sql_allows_queries_and_rejects_ddl(spark, tmp_path):
    analyst_sql.register_measurements(measurements(spark, {}, {"signal": float("nan")}))
    result_df = analyst_sql.run_statement(
        spark, f"{analyst_sql.MEAN_SIGNAL_PER_CARRIER};", str(tmp_path / "answer")
    )
    assert_rows(result_df, [("alpha", 20.0)])
    with pytest.raises(ParseException):
        analyst_sql.run_statement(
            spark, f"DROP VIEW {analyst_sql.MEASUREMENT_VIEW}", str(tmp_path / "never")
        )
