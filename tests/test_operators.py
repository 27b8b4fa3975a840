import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from signalmill.operators import cleaning, kpis, ordered, quantiles
from signalmill.operators.joins import lookup_join
from signalmill.operators.reshape import union_by_name
from signalmill.sources.csv_logs import csv_scan
from tests.building import SMALL_LOG, measurements, write_log
from tests.comparing import assert_rows, get_physical_plan


@pytest.fixture
def log(spark, tmp_path):
    return csv_scan(spark, write_log(tmp_path / "log.csv", SMALL_LOG))


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 11)
    return spark.range(600).select(
        key.alias("key"), "id", (F.col("id") % 7).alias("weight")
    )


def test_each_cleaning_step_drops_expected_rows(log):
    numeric_df = cleaning.drop_non_numeric_rows(log)
    valid_key_df = cleaning.filter_valid_key(cleaning.normalize_records(numeric_df))
    complete_df = cleaning.drop_incomplete(valid_key_df)
    clean_df = cleaning.filter_nonblank_postal(complete_df)
    assert [df.count() for df in (numeric_df, valid_key_df, complete_df, clean_df)] == [
        9,
        7,
        5,
        4,
    ]
    assert_rows(cleaning.clean_records(clean_df), clean_df)
    assert_rows(
        kpis.kpi_operator_postal(clean_df),
        [
            ("alpha", "08001", 15.0, 6.0),
            ("Alpha", "08001", 30.0, 6.0),
            ("beta", "08002", 5.0, 2.0),
        ],
    )
    assert_rows(
        kpis.status_counts(clean_df),
        [("08001", "up", 2), ("08001", "down", 1), ("08002", "up", 1)],
    )


def test_cleaning_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match=r"absent: \['signal', 'status'\]"):
        cleaning.clean_records(measurements(spark, {}).drop("signal", "status"))


def test_batch_kpis_keep_null_keys_but_join_drops_them(log):
    typed_df = cleaning.cast_measures(log)
    assert_rows(
        kpis.signal_by_operator(typed_df),
        [("alpha", 70 / 3), ("Alpha", 30.0), ("beta", 10.0), ("  ", 9.0), (None, 7.0)],
    )
    assert_rows(kpis.gps_precision_by_operator(typed_df), [("alpha", 5.0), (None, 3.0)])
    assert_rows(
        kpis.signal_and_gps_precision_by_operator(typed_df), [("alpha", 25.0, 5.0)]
    )


def test_merging_partial_sums_gives_weighted_means(spark):
    df = measurements(
        spark, {"signal": 10.0}, {"signal": 10.0}, {"signal": 40.0, "network": "5G"}
    )
    merged_df = kpis.merge_measure_sums(
        kpis.measure_sums(df, ["operator", "network"]), ["operator"]
    )
    assert_rows(merged_df.select("n", "avg_signal_strength"), [(3, 20.0)])


def test_hot_key_is_split_into_blocks_preserving_order(skewed, many_blocks):
    blocks = ordered.split_into_blocks(skewed, ["key"], ["id"])
    assert (
        blocks.groupBy("key", ordered.BLOCK).count().agg(F.max("count")).first()[0]
        < 150
    )

    actual = ordered.with_running_total(
        ordered.with_previous(blocks, ["key"], ["id"]), ["key"], ["id"], F.col("weight")
    )
    window = Window.partitionBy("key")
    weight_before = F.sum("weight").over(window.orderBy("id")) - F.col("weight")
    assert_rows(
        actual.select("id", "previous.id", "weight_before", "group_weight"),
        skewed.select(
            "id",
            F.lag("id").over(window.orderBy("id")),
            weight_before,
            F.sum("weight").over(window),
        ),
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_df = ordered.top_k(skewed, ["key"], [F.desc("id")], 2)
    assert_rows(top_df.filter("key = 5").select("place", "id"), [(1, 599), (2, 598)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_respects_broadcast_threshold(spark, skewed, how, broadcast_bytes):
    lookup_df = spark.range(3, 8).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("figure")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how, broadcast_bytes)
    assert ("Broadcast" in get_physical_plan(joined_df)) == bool(broadcast_bytes)
    assert_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_quartiles_match_numpy_across_group_sizes(spark, many_blocks):
    rng = random.Random(3)
    groups = {
        size: [rng.choice([7.0, rng.gauss(0, 9)]) for _ in range(size)]
        for size in (1, 2, 3, 4, 5, 6, 900)
    }
    invalid = [(1, None), (1, float("nan")), (2, float("inf")), (None, 3.0), (8, None)]
    valid = [(size, value) for size, values in groups.items() for value in values]
    histogram = quantiles.value_histogram(
        spark.createDataFrame(valid + invalid, "size INT, y DOUBLE"), ["size"], "y"
    )
    assert_rows(
        quantiles.quartiles(histogram, ["size"]),
        [
            (size, size, *np.quantile(values, [0.25, 0.5, 0.75]))
            for size, values in groups.items()
        ],
    )


def test_union_by_name_fills_missing_columns_widens_types_and_keeps_duplicates(spark):
    narrow_df = spark.createDataFrame([(1,), (1,)], "a INT")
    wide_df = spark.createDataFrame([("x", 0.5)], "b STRING, a DOUBLE")
    assert_rows(
        union_by_name(narrow_df, wide_df), [(1.0, None), (1.0, None), (0.5, "x")]
    )


def test_preview_numbers_rows_in_ascending_order(spark):
    df = spark.range(10).repartition(3)
    assert_rows(ordered.preview(df, ["id"], 2), [(1, 0), (2, 1)])
    assert_rows(ordered.preview(df, ["id"], 2, last=True), [(1, 8), (2, 9)])
