import json

import pytest
from pyspark.sql import functions as F

from signalmill.ingest import column_types, duplicates, quality, queries
from signalmill.ingest.handset_times import normalize_timestamps
from signalmill.operators.cleaning import clean_records, filter_valid_key
from signalmill.schemas import RECORD_FIELDS
from signalmill.sources.csv_logs import csv_scan, read_numbered_lines
from signalmill.sources.tables import store
from signalmill.sources.topics import FolderTopic
from tests.building import HEADER, time_at, measurements, messages, write_log
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


def with_file_names(df, *columns):
    return df.withColumns({name: F.substring_index(name, "/", -1) for name in columns})


def test_schema_inference_picks_narrowest_compatible_type(spark, tmp_path):
    lines = [HEADER, f"{'9' * 19},a,,,,08001, 7 ,NaN,1,x", "1,b,,,,+2,1e1,2,weak,y"]
    typed_df = column_types.csv_scan_inferred(
        spark, write_log(tmp_path / "log.csv", lines)
    )
    expected = {
        "hour": "double",
        "network": "string",
        "postal_code": "bigint",
        "status": "string",
    }
    assert dict(typed_df.select(*expected).dtypes) == expected
    assert_rows(
        typed_df.select("postal_code", "signal", "precission"),
        [(8001, 7.0, float("nan")), (2, 10.0, 2.0)],
    )


def test_invalid_values_in_numeric_column_are_rescued(spark, tmp_path):
    path = write_log(
        tmp_path / "log.csv",
        [f"t,a,,,,,{signal}" for signal in ("1", "2", "3", "weak", "NA")],
    )
    typed_df = column_types.csv_scan_inferred(
        spark, path, ["NA"], stray_share=0.25
    ).select("signal", "rescued")
    assert_rows(
        typed_df,
        [(1, None), (2, None), (3, None), (None, '{"signal":"weak"}'), (None, None)],
    )


def test_deduplication_distinguishes_resends_from_distinct_measurements(spark):
    nan_signal = {"signal": float("nan")}
    df = measurements(
        spark,
        {**nan_signal, "arrived_at": time_at(5)},
        nan_signal,
        {**nan_signal, "record_id": 2},
        {"signal": None},
        {"timestamp": None},
        {"timestamp": None},
    )
    deduped_df = duplicates.deduplicate_measurements(df).select(
        "record_id", "sends", "copies"
    )
    assert_rows(deduped_df, [(2, 2, 3), (4, 1, 1), (5, 1, 1), (6, 1, 1)])


def test_deduplication_shuffles_unskewed_data_once(spark, tmp_path):
    archive_df = store(
        measurements(spark, {}, {}, {"signal": 1.0}), str(tmp_path / "archive")
    )
    assert (
        get_physical_plan(duplicates.deduplicate_measurements(archive_df)).count(
            ") Exchange"
        )
        == 1
    )


@pytest.mark.parametrize("crowd_rows", [0, 2, duplicates.CROWD_ROWS])
def test_deduplication_of_edge_cases_is_independent_of_skew_threshold(
    spark, crowd_rows
):
    null_record = dict.fromkeys(RECORD_FIELDS)
    df = measurements(
        spark,
        null_record,
        {**null_record, "record_id": 1},
        null_record,
        {"signal": -0.0},
        {"signal": 0.0},
        {"operator": None, "arrived_at": time_at(1)},
        {"operator": None, "record_id": 6},
        {"operator": None},
        {"operator": ""},
        {"operator": "", "record_id": None, "arrived_at": None},
        {"signal": float("nan")},
        {"signal": float("nan"), "record_id": 11},
    )
    deduped_df = duplicates.deduplicate_measurements(df, crowd_rows)
    assert deduped_df.dtypes == [*df.dtypes, ("sends", "bigint"), ("copies", "bigint")]
    assert_rows(
        deduped_df.select(
            "record_id", "arrived_at", F.col("signal").cast("string"), "sends", "copies"
        ),
        [
            (1, time_at(0), None, 1, 2),
            (3, time_at(0), None, 1, 1),
            (4, time_at(0), "0.0", 2, 2),
            (6, time_at(0), "20.0", 3, 3),
            (None, None, "20.0", 2, 2),
            (11, time_at(0), "NaN", 1, 2),
        ],
    )
    assert duplicates.deduplicate_measurements(
        measurements(spark), crowd_rows
    ).isEmpty()


@pytest.mark.parametrize("sends", [1, 20_000])
def test_deduplication_does_not_sort_hot_key_in_single_task(spark, monkeypatch, sends):
    sorted_row_counts = []
    original_merge = duplicates._merge_by_sorting

    def count_and_merge(df):
        sorted_row_counts.append(df.count())
        return original_merge(df)

    monkeypatch.setattr(duplicates, "_merge_by_sorting", count_and_merge)
    hot_key_df = (
        spark.range(20_000)
        .crossJoin(measurements(spark, {}))
        .withColumn("record_id", 2 + F.col("id") % sends)
    )
    deduped_df = duplicates.deduplicate_measurements(
        hot_key_df.drop("id").unionByName(measurements(spark, {"signal": 1.0}))
    )
    assert_rows(
        deduped_df.select("record_id", "sends", "copies"),
        [(1, 1, 1), (2, sends, 20_000)],
    )
    assert sorted_row_counts == [1]


def test_duplicate_files_require_same_lines_in_same_order(spark, tmp_path):
    for name, lines in {
        "a": ["x", "y"],
        "b": ["x", "y"],
        "c": ["y", "x"],
        "d": ["x", "", "y"],
    }.items():
        write_log(tmp_path / name, lines)
    result_df = duplicates.find_duplicate_files(
        read_numbered_lines(spark, str(tmp_path))
    )
    assert_rows(
        with_file_names(result_df, "file_id", "original_id"),
        [
            ("a", 2, "a", False),
            ("b", 2, "a", True),
            ("c", 2, "c", False),
            ("d", 3, "d", False),
        ],
    )


def test_field_profile_distinguishes_types_and_counts_duplicate_keys_once(spark):
    # Synthetic payloads.
    payload = rb'{"a":1,"a":"1","b":"true","c":"{","d":NaN,"e":"NaN","f":"\"NaN\"","g\"":{"x":1,"x":2},"":[],"h":null}'
    long_payload = json.dumps({"trace": '\\"' * 30_000, "status": False}).encode()
    profile_df = quality.profile_message_fields(
        messages(
            spark,
            {"payload": payload},
            {"payload": long_payload},
            {"payload": payload + b"x"},
        )
    )
    string_fields = dict.fromkeys(["a", "b", "c", "f", "trace"], "string")
    other_fields = {
        "d": "nan",
        "e": "nan",
        'g"': "object",
        "": "array",
        "h": "null",
        "status": "boolean",
    }
    expected = [
        (field, json_type, 1, field == "status")
        for field, json_type in (string_fields | other_fields).items()
    ]
    assert_rows(profile_df.select("field", "kind", "messages", "in_schema"), expected)


def test_handset_timestamps_are_normalized_from_alternative_formats(spark):
    expected = {
        "2024-03-10 02:00:00": ("standard", "2024-03-10 02:00:00"),
        "2024-03-10T02:00:05Z": ("iso", "2024-03-10 02:00:05"),
        "09/03/2024 23:15": ("day_first", "2024-03-09 23:15:00"),
        "1710036030": ("epoch", "2024-03-10 02:00:30"),
        "02:01:00": ("time_of_day", "2024-03-10 02:01:00"),
        "02:01:01": ("time_of_day", "2024-03-09 02:01:01"),
    }
    expected |= {
        text: ("unreadable", text)
        for text in ("30/02/2024 10:00", "25:00:00", "9" * 18, "--:--", None)
    }
    normalized_df = normalize_timestamps(
        measurements(spark, *({"timestamp": text} for text in expected))
    )
    assert_rows(normalized_df.select("time_format", "timestamp"), expected.values())
