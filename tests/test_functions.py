from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import functions as F

from signalmill.functions import fingerprints, numbers, text, times

NAN, INF = float("nan"), float("inf")


def evaluate(spark, function, values, data_type="STRING"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return {
        row[0]: row[1] for row in df.select("value", function(F.col("value"))).collect()
    }


def test_to_number_parses_only_finite_decimal_strings(spark):
    expected = {" 24 ": 24, "+7": 7, "2.400e+01": 24, "-.5": -0.5, "5.": 5, "007": 7}
    expected |= dict.fromkeys(
        [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "35,0",
            "12d",
            "0x1p3",
            "\t5",
            "5\n",
            "\u0663",
        ]
    )
    assert evaluate(spark, numbers.to_number, expected) == expected


def test_is_unconvertible_is_false_for_missing_values(spark):
    expected = {
        None: False,
        "NaN": False,
        "1": False,
        "nan": True,
        " NaN": True,
        "": True,
        "weak": True,
    }
    assert evaluate(spark, numbers.is_unconvertible, expected) == expected


def test_is_finite_is_never_null(spark):
    actual = evaluate(
        spark, numbers.is_finite, [None, NAN, INF, -INF, 0.0, -3e38], "FLOAT"
    )
    assert list(actual.values()) == [False, False, False, False, True, True]


def test_exceeds_threshold_ignores_rounding_error_and_nan(spark):
    actual = evaluate(
        spark,
        lambda value: numbers.exceeds_threshold(value, 5),
        [5.0000001, 5.000001, NAN, INF],
        "DOUBLE",
    )
    assert list(actual.values()) == [False, True, False, True]


def test_is_blank_and_is_all_spaces_differ_on_tabs_and_unicode_whitespace(spark):
    values = ["", "  ", "\t", "\xa0\u3000", " a "]
    assert list(evaluate(spark, text.is_blank, values).values()) == [
        True,
        True,
        True,
        True,
        False,
    ]
    assert list(evaluate(spark, text.is_all_spaces, values).values()) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_canonical_name_keeps_accents_and_inner_spaces(spark):
    expected = {"\xa0ZU\u0301R  Net\t": "z\xfar  net", "Zur": "zur", None: None}
    assert evaluate(spark, text.canonical_name, expected) == expected


def test_postal_codes_are_repaired_or_nulled(spark):
    expected = dict.fromkeys(["4471", "4471.0", " 4471.0 ", "04471"], "04471") | {
        "0": "00000"
    }
    expected |= dict.fromkeys(
        [
            "nan",
            "",
            "4471.00",
            "4471.0.0",
            "4471 .0",
            "123456",
            "\t4471",
            "4471\n",
            None,
        ]
    )
    assert evaluate(spark, text.repaired_postal_code, expected) == expected


def test_event_time_parses_strict_format_as_utc(spark):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-02-29 00:00:00": datetime(2024, 2, 29),
    }
    expected |= dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "10:00:00",
        ]
    )
    expected |= dict.fromkeys(
        ["2024-1-1 00:00:00", "2024-01-01T00:00:00", "2024-01-01 00:00:00 ", None]
    )
    assert evaluate(spark, times.event_time, expected) == expected


def test_tumbling_windows_ignore_session_time_zone_and_support_pre_epoch_times(spark):
    expected = {
        datetime(2024, 3, 10, 2, 59, 59, 999999): datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 3): datetime(2024, 3, 10, 3),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
    }
    assert (
        evaluate(
            spark,
            lambda ts: times.tumbling_window_start(ts, times.HOUR),
            expected,
            "TIMESTAMP_NTZ",
        )
        == expected
    )


def test_current_time_and_time_literals_are_utc(spark):
    noon_utc_plus_2 = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    now, literal = (
        spark.range(1)
        .select(times.utc_now(), times.time_literal(noon_utc_plus_2))
        .first()
    )
    assert abs(now - datetime.now(UTC).replace(tzinfo=None)) < timedelta(minutes=1)
    assert literal == datetime(2024, 1, 1, 10)


def test_fingerprints_depend_on_duplicates_nulls_and_field_boundaries_but_not_row_order(
    spark,
):
    groups = [
        [("a", "b"), ("c", None)],
        [("c", None), ("a", "b")],
        [("a", "b"), (None, "c")],
        [("ab", ""), ("c", None)],
        [("a", "b"), ("c", None), ("c", None), ("c", None)],
    ]
    rows = [(i, *row) for i, group in enumerate(groups) for row in group]
    df = spark.createDataFrame(rows, "i INT, x STRING, y STRING")
    fingerprint = fingerprints.multiset_fingerprint(fingerprints.row_digest("x", "y"))
    actual = [row[1] for row in df.groupBy("i").agg(fingerprint).orderBy("i").collect()]
    assert actual[0] == actual[1]
    assert len(set(actual)) == 4
