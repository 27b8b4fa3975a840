"""Test reports on small synthetic datasets against hand-computed results, covering ties, boundaries and empty cases."""

from datetime import date

import pytest

from signalmill.ingest import queries as ingest
from signalmill.lake import queries as lake
from signalmill.reports import queries as reports
from tests.building import RECORD, START, time_at
from tests.comparing import assert_rows
from tests.rough_tables import SCHEMAS, write_tables

NAN = float("nan")
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def folder(tmp_path):
    """Return a data directory factory. Pass measurements as overrides of ``RECORD`` and other tables as row tuples."""

    def write_data_dir(*overrides, **tables):
        rows = {
            name: [dict(zip(SCHEMAS[name], row, strict=True)) for row in table]
            for name, table in tables.items()
        }
        records = [
            {"record_id": i, "arrived_at": START, **RECORD, **override}
            for i, override in enumerate(overrides)
        ]
        return write_tables(tmp_path, {"measurements": records, **rows})

    return write_data_dir


def readings(*groups):
    """Build ``n`` measurement overrides for each ``(operator, postal_code, signal, n)`` tuple."""
    return [
        dict(zip(["operator", "postal_code", "signal"], group))
        for *group, n in groups
        for _ in range(n)
    ]


def test_best_operators_requires_five_rows_and_breaks_ties_by_name(spark, folder):
    tied = [("c", "1", 9, 5), ("a", "1", 9, 5)]
    data_dir = folder(
        *readings(("d", "1", 30, 5), ("b", "1", 20, 6), *tied, ("e", "1", 60, 4))
    )
    expected = [
        ("1", 1, "d", 5, 30.0, 4),
        ("1", 2, "b", 6, 20.0, 4),
        ("1", 3, "a", 5, 9.0, 4),
    ]
    assert_rows(reports.best_operators_by_postal(spark, data_dir), expected)


def test_weak_spots_use_pooled_competitor_mean_and_exclude_ties(spark, folder):
    pooled = [("a", "1", 10, 5), ("b", "1", 20, 3), ("c", "1", 45, 2)]
    tied = [("a", "2", 10, 5), ("b", "2", 10, 5)]
    too_few_rows = [("a", "3", 0, 5), ("b", "3", 60, 4)]
    small_gap = [("a", "4", 10, 5), ("b", "4", 11, 5)]
    result_df = reports.operator_weak_spots(
        spark, folder(*readings(*pooled, *tied, *too_few_rows, *small_gap))
    )
    assert_rows(result_df, [("a", 1, "1", 5, 10.0, 30.0), ("a", 2, "4", 5, 10.0, 11.0)])


def test_head_to_head_counts_wins_and_ties_where_both_operators_have_five_rows(
    spark, folder
):
    competitor_groups = [
        ("b", "1", 5, 5),
        ("b", "2", 5, 5),
        ("b", "3", 15, 5),
        ("b", "4", 10, 5),
        ("b", "5", 60, 4),
    ]
    data_dir = folder(
        *readings(
            *(("a", code, 10, 5) for code in "12345"),
            *competitor_groups,
            ("c", "6", 1, 5)
        )
    )
    assert_rows(
        reports.operator_head_to_head(spark, data_dir), [("a", "b", 4, 2, 1, 1)]
    )


def test_hour_of_week_profile_starts_on_monday_and_uses_event_time(spark, folder):
    sunday = {"timestamp": "2024-03-10 23:59:59"}
    monday = {"timestamp": "2024-03-11 00:00:00"}
    data_dir = folder(
        sunday,
        sunday,
        {**sunday, "status": "down", "signal": 5},
        monday,
        {"timestamp": "noon"},
    )
    expected = [("4G", 7, 23, 3, 15.0, 1 / 3, 0.75), ("4G", 1, 0, 1, 20.0, 0.0, 0.25)]
    assert_rows(reports.hour_of_week_profile(spark, data_dir), expected)


def test_signal_drop_must_exceed_five_within_one_day_of_baseline(spark, folder):
    cases = {
        "drops": (14, MINUTES_PER_DAY),
        "by five only": (15, MINUTES_PER_DAY),
        "too late": (0, MINUTES_PER_DAY + 60),
    }
    later_rows = [
        {"operator": name, "signal": level, "arrived_at": time_at(minute)}
        for name, (level, minute) in cases.items()
    ]
    data_dir = folder(*[{"operator": name} for name in cases] * 20, *later_rows * 3)
    assert_rows(
        reports.signal_drop_hours(spark, data_dir),
        [("drops", time_at(MINUTES_PER_DAY), 3, 14.0, 20, 20.0)],
    )


def test_delay_bucket_upper_bound_is_inclusive(spark, folder):
    data_dir = folder(
        *(
            {"arrived_at": time_at(minute)}
            for minute in (-1, 0, 0.5, 5, 60, MINUTES_PER_DAY, MINUTES_PER_DAY + 1)
        ),
        {"timestamp": None}
    )
    buckets = [
        ("early", 1, 1),
        ("within_30s", 2, 0),
        ("within_5m", 1, 0),
        ("within_1h", 1, 1),
        ("within_1d", 1, 1),
    ]
    buckets += [("later", 1, 1), ("unknown", 1, 0)]
    assert_rows(
        reports.arrival_delay_profile(spark, data_dir),
        [("alpha", *row, row[1] / 8) for row in buckets],
    )


def test_key_load_reports_peak_messages_per_second(spark, folder):
    events = [
        ("a", 0, b"12"),
        ("a", 0.01, b""),
        ("a", 59, b"123"),
        ("b", 0, b"1"),
        ("b", 60, b"1"),
    ]
    data_dir = folder(
        stream_messages=[
            (i, key, time_at(minute), body)
            for i, (key, minute, body) in enumerate(events)
        ]
    )
    expected = [
        (time_at(0), "a", 3, 5, 2, 0.75),
        (time_at(0), "b", 1, 1, 1, 0.25),
        (time_at(60), "b", 1, 1, 1, 1.0),
    ]
    assert_rows(reports.message_key_load(spark, data_dir), expected)


def test_grouping_level_distinguishes_subtotals_from_null_keys(spark, folder):
    data_dir = folder(
        {}, {"network": None, "signal": 40, "provider": "fused", "postal_code": "2"}
    )
    totals_df = reports.kpi_drilldown_totals(spark, data_dir)
    per_network = [
        (5, None, "4G", None, 1, 20.0, 4.0, 1),
        (5, None, None, None, 1, 40.0, None, 1),
    ]
    assert_rows(
        totals_df.filter("level IN (5, 7)"),
        [*per_network, (7, None, None, None, 2, 30.0, 4.0, 2)],
    )
    assert totals_df.count() == 12


def test_kpi_definitions_aggregate_different_rows(spark, folder):
    data_dir = folder(
        {},
        {"operator": "ALPHA", "provider": "fused", "precision": 8},
        {"signal": 50, "precision": NAN},
    )
    assert_rows(
        reports.kpi_definition_gap(spark, data_dir),
        [("alpha", 3, 30.0, 4.0, 2, 20.0, 6.0)],
    )


def test_mean_of_batch_means_underweights_larger_batch(spark, folder):
    data_dir = folder(
        {},
        {},
        {"arrived_at": time_at(0.49)},
        {"arrived_at": time_at(0.5), "signal": 40, "precision": 8},
    )
    assert_rows(
        reports.batch_mean_bias(spark, data_dir),
        [("alpha", 4, 2, 25.0, 30.0, 5.0, 6.0)],
    )


def test_dropped_row_is_counted_under_every_failed_validation(spark, folder):
    data_dir = folder(
        {},
        {"postal_code": "\t"},
        {"postal_code": " ", "signal": NAN},
        {"operator": None, "status": None},
    )
    expected = [
        (date(2024, 3, 10), "alpha", 3, 1, 1, 0, 0, 2),
        (date(2024, 3, 10), None, 1, 0, 0, 0, 1, 0),
    ]
    assert_rows(ingest.cleaning_loss_report(spark, data_dir), expected)


def test_preferred_spelling_is_most_frequent_with_lexicographic_tiebreak(spark, folder):
    counts = {"z\xfar": 2, "Z\xfar": 2, "Zu\u0301r\xa0": 1}
    data_dir = folder(
        *({"operator": name} for name, n in counts.items() for _ in range(n)),
        {"operator": " "}
    )
    expected = [(name, "z\xfar", n, "Z\xfar", 3) for name, n in counts.items()]
    assert_rows(ingest.operator_spelling_variants(spark, data_dir), expected)


def test_file_listings_aggregate_by_partition_and_by_age(spark, folder):
    files = [
        (
            "processed-data/t/year=2024/month=03/day=10/hour=02/a.parquet",
            10,
            time_at(0),
        ),
        (
            "processed-data/t/year=2024/month=03/day=10/hour=02/deeper/b.parquet",
            0,
            time_at(0),
        ),
        (
            "processed-data/t/year=2024/month=02/day=30/hour=02/c.parquet",
            5,
            time_at(-121),
        ),
        ("processed-data/t/d.tmp", 100, time_at(-121)),
        ("elsewhere/t/e.parquet", 1000, time_at(MINUTES_PER_DAY)),
    ]
    data_dir = folder(lake_objects=[(i, *file, None) for i, file in enumerate(files)])
    assert_rows(
        lake.lake_hour_folder_index(spark, data_dir),
        [("t", time_at(0), 2, 10, 1), ("t", None, 1, 5, 0)],
    )
    assert_rows(
        lake.lake_storage_review(spark, data_dir),
        [("t", None, 1, 2, 10, 115), ("t", None, 2, 2, 105, 105)],
    )


def test_preview_orders_by_path_not_object_id(spark, folder):
    rows = [
        (object_id, row_no, START, "a", "1", 1.0, 1.0)
        for object_id in (1, 2)
        for row_no in (1, 2, 3)
    ]
    data_dir = folder(
        lake_operator_rows=rows,
        lake_objects=[(1, "z", 1, START, None), (2, "y", 1, START, None)],
    )
    ordered_keys = [(2, 1), (2, 2), (2, 3), (1, 1), (1, 2), (1, 3)]
    sides = {"head": ordered_keys[:5], "tail": ordered_keys[1:]}
    expected = [
        (side, position, *row)
        for side in sides
        for position, row in enumerate(sides[side], 1)
    ]
    assert_rows(
        lake.lake_preview(spark, data_dir).select(
            "side", "place", "object_id", "row_no"
        ),
        expected,
    )


def test_status_history_range_is_start_inclusive_and_end_exclusive(spark, folder):
    batches = [
        (-1, "up", 50),
        (0, "up", 1),
        (0, "up", 1),
        (5, "up", 1),
        (5, "down", 1),
        (60, "up", 50),
    ]
    data_dir = folder(
        lake_status_rows=[
            (i, 1, time_at(minute), "1", *count)
            for i, (minute, *count) in enumerate(batches)
        ]
    )
    rollup_df = lake.status_history_rollup(
        spark, data_dir, time_at(0), time_at(60)
    ).drop("day", "postal_code")
    assert_rows(rollup_df, [("up", 3, 2, 0.75), ("down", 1, 1, 0.25)])


def test_partially_written_batches_missing_hours_and_postal_scorecard(spark, folder):
    operator_rows = [
        (1, 1, time_at(0), "a", "1", 10.0, None),
        (2, 1, time_at(180), "b", "1", 20.0, 3.0),
    ]
    operator_rows.append((2, 2, time_at(180), "b", "2", NAN, 1.0))
    status_rows = [
        (3, 1, time_at(0), "1", "up", 4),
        (4, 1, time_at(119), "1", "UP", 2),
        (5, 1, time_at(119), "3", "down", 1),
    ]
    data_dir = folder(lake_operator_rows=operator_rows, lake_status_rows=status_rows)
    partial_batches = [
        (time_at(180), "network-status", 2, 1),
        (time_at(119), "kpi-operator", 2, 2),
    ]
    assert_rows(lake.lake_half_written_batches(spark, data_dir), partial_batches)
    assert_rows(
        lake.lake_missing_hours(spark, data_dir),
        [("kpi-operator", time_at(60), time_at(180))],
    )
    expected = [
        ("1", 2, 15.0, 3.0, 6, 4, 0, 2),
        ("2", 1, None, 1.0, 0, 0, 0, 0),
        ("3", 0, None, None, 1, 0, 1, 0),
    ]
    assert_rows(
        lake.postal_scorecard(spark, data_dir).drop(
            "degraded_count", "emergency_count", "off_count"
        ),
        expected,
    )


def test_duplicate_files_within_ten_minutes_are_reported_and_excluded_from_copy(
    spark, folder, tmp_path
):
    files = {
        1: (0, "ab"),
        2: (10, "ba"),
        3: (20, "ab"),
        4: (30.5, "ab"),
        5: (31, "abb"),
    }
    rows = [
        (object_id, row_no, time_at(minute), operator, "1", 1.0, None)
        for object_id, (minute, operators) in files.items()
        for row_no, operator in enumerate(operators, 1)
    ]
    replayed_df = lake.lake_replayed_files(
        spark, folder(lake_operator_rows=rows), str(tmp_path / "copy")
    )
    assert_rows(replayed_df, [(2, time_at(10), 1, 2), (3, time_at(20), 2, 2)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "copy")),
        [row for row in rows if row[0] not in (2, 3)],
    )


def test_outage_hour_requires_two_down_reports_and_at_least_half_down(spark, folder):
    counts_by_hour = {0: (2, 2), 1: (3, 0), 2: (2, 3), 3: (1, 0), 4: (2, 0), 6: (2, 0)}
    counts = [
        (hour, status, n)
        for hour, pair in counts_by_hour.items()
        for status, n in zip(["down", "up"], pair)
    ]
    data_dir = folder(
        lake_status_rows=[
            (i, 1, time_at(60 * hour), "1", *count)
            for i, (hour, *count) in enumerate(counts)
        ]
    )
    expected = [
        ("1", time_at(0), time_at(60), 2, 5, 7),
        ("1", time_at(240), time_at(240), 1, 2, 2),
        ("1", time_at(360), time_at(360), 1, 2, 2),
    ]
    assert_rows(lake.postal_outage_episodes(spark, data_dir), expected)


def test_reconciliation_reports_missing_and_extra_rows_separately_per_hour(
    spark, folder, tmp_path
):
    status_rows = [
        (1, 1, time_at(59), "08001", "up", 1),
        (2, 1, time_at(60), "08001", "down", 1),
        (3, 1, time_at(180), "08001", "up", 2),
    ]
    data_dir = folder(
        {},
        {"signal": None},
        {"arrived_at": time_at(60)},
        {"arrived_at": time_at(120)},
        lake_status_rows=status_rows,
    )
    expected = [
        (1, 1, 0, 0, 0, "match"),
        (1, 1, 2, 1, 1, "differs"),
        (1, 0, 1, 1, 0, "archive_only"),
    ]
    expected += [(0, 2, 1, 0, 2, "lake_only")]
    result_df = lake.lake_archive_reconciliation(
        spark, data_dir, str(tmp_path / "groups")
    )
    assert_rows(
        result_df, [(time_at(60 * hour), *row) for hour, row in enumerate(expected)]
    )
    mismatches = [
        (time_at(60), "up", 1, 0),
        (time_at(60), "down", 0, 1),
        (time_at(120), "up", 1, 0),
        (time_at(180), "up", 0, 2),
    ]
    assert_rows(
        spark.read.parquet(str(tmp_path / "groups")).drop("postal_code"), mismatches
    )
