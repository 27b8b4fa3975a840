import re

import pytest
from pyspark.sql import functions as F

from signalmill.operators.cleaning import clean_records
from signalmill.reports import queries, rankings, trends
from signalmill.sources.tables import read_table
from tests.building import measurements
from tests.comparing import assert_rows, get_physical_plan


def test_head_to_head_is_independent_of_tile_size(spark, data_dir):
    clean_df = clean_records(read_table(spark, data_dir, "measurements"))
    assert_rows(
        rankings.head_to_head(clean_df, tile_size=4), rankings.head_to_head(clean_df)
    )


def test_daily_trend_leaves_gaps_for_missing_days(spark):
    readings = [(1, 10.0), (2, 20.0), (2, 20.0), (8, 50.0)]
    df = measurements(
        spark,
        *(
            {"timestamp": f"2024-03-0{day} 12:00:00", "signal": signal}
            for day, signal in readings
        ),
    )
    trend = trends.daily_trend(df).select(
        F.day("day"), "day_before_signal", "week_before_signal", "seven_day_signal"
    )
    assert_rows(
        trend, [(1, None, None, 10.0), (2, 10.0, None, 50 / 3), (8, None, 10.0, 30.0)]
    )


def test_operator_postal_kpis_use_column_pruning_and_predicate_pushdown(
    spark, data_dir
):
    plan = get_physical_plan(queries.operator_postal_kpis(spark, data_dir))
    assert (
        "ReadSchema: struct<operator:string,postal_code:string,signal:float,precision:float,status:string>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(operator\)", plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.operator_postal_kpis,
        queries.postal_status_counts,
        queries.operator_kpi_join,
        queries.kpi_definition_gap,
    ],
)
def test_kpis_scan_once_and_shuffle_only_partial_aggregates(spark, data_dir, query):
    nodes = re.findall(
        r"^\(\d+\) (Scan|HashAggregate|Exchange)",
        get_physical_plan(query(spark, data_dir)),
        re.MULTILINE,
    )
    assert nodes == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]
