import numpy as np
import pytest
from pyspark.sql import functions as F

from signalmill.duckdb_sql import CLEAN_ARCHIVE
from signalmill.profiling import charts, columns, queries, sketches
from signalmill.schemas import LOG_COLUMNS
from signalmill.sources.tables import read_log_rows, read_table
from tests.building import time_at, measurements
from tests.comparing import assert_rows, run_sql

NAN = float("nan")


@pytest.fixture
def points(spark):
    rows = [("a", y) for y in (1.0, 2.0, 3.0, 4.0, 5.0, 100.0, NAN)] + [
        ("b", -2.0),
        ("c", None),
        (None, 9.0),
    ]
    return spark.createDataFrame(rows, "`the.label` STRING, y DOUBLE")


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_box_plot_statistics_and_outliers(points):
    assert_rows(
        charts.boxes(points, "the.label", "y"),
        [
            ("a", 6, 2.25, 3.5, 4.75, 1.0, 5.0, 1),
            ("b", 1, -2.0, -2.0, -2.0, -2.0, -2.0, 0),
        ],
    )
    assert_rows(
        charts.box_outliers(points, "the.label", "y"), [("a", 100.0, -1.5, 8.5, "high")]
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame([("a", y) for y in (-1, 2, 3, 4, 7)], "x STRING, y INT")
    assert charts.box_outliers(df, "x", "y").isEmpty()


def test_stacked_bars_sum_positive_and_negative_values_separately(points):
    assert_rows(
        charts.stacked_bars(points, "the.label", "y"),
        [("a", 6, 115.0, 115.0, 0.0), ("b", 1, -2.0, 0.0, -2.0)],
    )


@pytest.mark.parametrize(
    "chart", [charts.stacked_bars, charts.boxes, charts.box_outliers]
)
def test_charts_reject_non_numeric_y_axis(points, chart):
    with pytest.raises(ValueError, match="needs numbers"):
        chart(points, "y", "the.label")


def test_density_grid_does_not_clip_extreme_values(spark):
    df = spark.createDataFrame(
        [(-0.5, -1.0), (0.0, 5.0), (0.9, 9.9), (1e300, 0.0), (NAN, 1.0)],
        "y DOUBLE, x DOUBLE",
    )
    assert_rows(
        charts.density_grid(df, "y", "x", 1, 5),
        [(-1.0, -5.0, 1), (0.0, 5.0, 2), (1e300, 0.0, 1)],
    )


def test_profiling_handles_columns_with_only_missing_values(spark):
    df = measurements(
        spark,
        {"signal": NAN, "network": None},
        {"signal": None, "network": None, "precision": None},
    )
    assert_rows(
        columns.describe_numbers(df, ["signal", "precision"]),
        [("signal", 0, *[None] * 7), ("precision", 1, 4.0, None, *[4.0] * 5)],
    )
    assert_rows(
        columns.describe_categorical_columns(df, ["network"]),
        [("network", 0, 0, None, 0)],
    )
    assert_rows(columns.distinct_counts(df, ["network"]), [("network", 1)])
    assert_rows(columns.distinct_counts(df.limit(0), ["network"]), [("network", 0)])


def test_stddev_is_numerically_stable_with_large_offset(spark):
    df = spark.createDataFrame(
        [(1e9 + delta,) for delta in (1.0, 2.0, 3.0)], "y DOUBLE"
    )
    assert columns.describe_numbers(df, ["y"]).first().std == 1.0


def test_samples_are_correctly_sized_deterministic_and_uniform(spark, tables):
    sample_df = queries.scatter_sample(spark, tables)
    archive_df = read_table(spark, tables, "measurements")
    shuffled_df = archive_df.union(archive_df).repartition(5)
    assert_rows(
        charts.sample_points(shuffled_df, "operator", "signal", "precision", 200),
        sample_df,
    )

    records = archive_df.toPandas().drop_duplicates("record_id")
    populations = records[
        np.isfinite(records.signal) & np.isfinite(records.precision)
    ].groupby("operator")
    samples = sample_df.toPandas().groupby("operator")
    assert samples.ngroups == populations.ngroups
    for operator, sample in samples:
        population = populations.get_group(operator)
        assert sample.record_id.nunique() == len(sample) == min(200, len(population))
        assert set(sample.population) == {len(population)}
        is_sampled = population.record_id.isin(sample.record_id)
        for column in ("signal", "precision", "arrived_at"):
            percentile_ranks = population[column].rank(method="max", pct=True)[
                is_sampled
            ]
            assert (
                percentile_ranks - percentile_ranks.rank(method="max", pct=True)
            ).abs().max() <= 0.2


def test_approx_quantiles_are_within_rank_error_tolerance(spark, tables):
    archive_pdf = read_table(spark, tables, "measurements").toPandas()
    by_operator = archive_pdf.replace([np.inf, -np.inf], NAN).groupby("operator")
    estimates = queries.approx_measure_quantiles(spark, tables).collect()
    assert (
        len(estimates) == (by_operator[["signal", "precision"]].count() > 0).sum().sum()
    )
    for row in estimates:
        values = np.sort(
            by_operator.get_group(row.operator)[row.column_name]
            .dropna()
            .to_numpy(float)
        )
        assert (row.n, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, p in sketches.QUANTILES.items():
            assert (
                np.abs(np.flatnonzero(values == row[name]) + 1 - p * row.n).min()
                <= 0.005 * row.n + 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    log_pdf = read_log_rows(spark, tables).toPandas()
    estimates = queries.approx_distinct_counts(spark, tables).collect()
    assert tuple(row.column_name for row in estimates) == LOG_COLUMNS
    for column, null_count, estimate in estimates:
        assert null_count == log_pdf[column].isna().sum()
        assert is_close_count(estimate, log_pdf[column].nunique(dropna=False))


def test_approx_distinct_counts_include_nulls_and_empty_strings(spark):
    df = spark.createDataFrame(
        [(text, None) for text in ("", " ", None, None)], "a STRING, b STRING"
    )
    assert_rows(
        sketches.estimate_distinct_counts(df, ["a", "b"]), [("a", 2, 3), ("b", 4, 1)]
    )


def test_weekly_reach_window_covers_seven_calendar_days(spark):
    visits = [(0, "a"), (0, "a"), (0, "b"), (6, "b"), (6, "c"), (7, "d")]
    df = measurements(
        spark,
        *(
            {"arrived_at": time_at(day * 24 * 60), "postal_code": code}
            for day, code in visits
        ),
    )
    reach_df = sketches.postal_reach(sketches.daily_reach_sketches(df))
    expected = [(10, 3, 2, 2), (16, 2, 2, 3), (17, 1, 1, 3)]
    assert_rows(reach_df.select(F.day("day"), "n", "day_codes", "week_codes"), expected)


def test_approx_postal_reach_is_within_tolerance(spark, tables):
    daily_codes_sql = f"SELECT operator, arrived_at::DATE, list(postal_code) FROM {CLEAN_ARCHIVE} GROUP BY ALL"
    _, rows = run_sql(daily_codes_sql, tables)
    estimates = {
        (row.operator, row.day): row
        for row in queries.approx_postal_reach(spark, tables).collect()
    }
    assert len(estimates) == len(rows)
    for operator, day, day_codes in rows:
        week_codes = set().union(
            *(
                codes
                for op, date, codes in rows
                if op == operator and 0 <= (day - date).days < 7
            )
        )
        row = estimates[operator, day]
        assert row.n == len(day_codes)
        assert is_close_count(row.day_codes, len(set(day_codes))) and is_close_count(
            row.week_codes, len(week_codes)
        )
