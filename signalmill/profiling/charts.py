"""The numbers behind bar, box and scatter charts, reduced on the cluster to what a screen can show."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.operators.cleaning import require_columns
from signalmill.operators.joins import lookup_join
from signalmill.operators.ordered import top_k
from signalmill.operators.quantiles import QUARTILES, quartiles, value_histogram
from signalmill.operators.reshape import column_named, numeric_columns

# A box plot's fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = 1.5


def _require_numeric(rows: DataFrame, *names: str) -> None:
    require_columns(rows, names)
    for name in names:
        if name not in numeric_columns(rows):
            raise ValueError(
                f"The chart needs numbers in {name}, which holds {dict(rows.dtypes)[name]}."
            )


def select_points(rows: DataFrame, x: str, y: str) -> DataFrame:
    """The ``(x, y)`` pairs that can be drawn: x is not null and y is a finite number."""
    require_columns(rows, [x])
    _require_numeric(rows, y)
    points = rows.select(
        column_named(x).alias("x"), column_named(y).cast("double").alias("y")
    )
    return points.filter(F.isnotnull("x") & is_finite(F.col("y")))


def stacked_bars(rows: DataFrame, x: str, y: str) -> DataFrame:
    """One bar per x, on which its rows stack: their number, their total, and its parts on each side of zero."""
    return (
        select_points(rows, x, y)
        .groupBy("x")
        .agg(
            F.count("*").alias("segments"),
            F.sum("y").alias("total"),
            F.sum(F.greatest("y", F.lit(0.0))).alias("positive_total"),
            F.sum(F.least("y", F.lit(0.0))).alias("negative_total"),
        )
    )


def _iqr_fences() -> tuple[Column, Column]:
    reach = IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return F.col("q1") - reach, F.col("q3") + reach


def boxes(rows: DataFrame, x: str, y: str) -> DataFrame:
    """One box per x: exact quartiles, whiskers at the last values within the fences, and the count beyond."""
    value = F.col("value")
    inside = value.between(*_iqr_fences())
    summaries = quartiles(
        value_histogram(select_points(rows, x, y), ["x"], "y"),
        ["x"],
        F.min(F.when(inside, value)).alias("whisker_low"),
        F.max(F.when(inside, value)).alias("whisker_high"),
        F.sum(F.when(inside, 0).otherwise(F.col("weight"))).alias("outliers"),
    )
    return summaries.select(
        "x", "n", *QUARTILES, "whisker_low", "whisker_high", "outliers"
    )


def box_outliers(
    rows: DataFrame, x: str, y: str, known_boxes: DataFrame | None = None
) -> DataFrame:
    """The rows strictly outside the fences of their x, with ``low_fence``, ``high_fence`` and ``side``.

    If the result of :func:`boxes` is at hand, pass it as ``known_boxes`` to save finding the quartiles again.
    """
    if known_boxes is None:
        known_boxes = quartiles(
            value_histogram(select_points(rows, x, y), ["x"], "y"), ["x"]
        )
    low, high = _iqr_fences()
    fences = known_boxes.select(
        F.col("x").alias("_box"), low.alias("low_fence"), high.alias("high_fence")
    )
    value = column_named(y)
    side = F.when(value < F.col("low_fence"), "low").when(
        value > F.col("high_fence"), "high"
    )
    judged = lookup_join(
        rows.filter(is_finite(value)).withColumn("_box", column_named(x)),
        fences,
        ["_box"],
    )
    return judged.withColumn("side", side).dropna(subset="side").drop("_box")


def density_grid(
    rows: DataFrame, x: str, y: str, width: float, height: float
) -> DataFrame:
    """Count the ``points`` in each cell of a grid through zero. A cell includes its lower edges only."""
    _require_numeric(rows, x, y)
    if width <= 0 or height <= 0:
        raise ValueError("Cells need a positive width and height.")

    def lower_edge(name: str, size: float) -> Column:
        steps = F.col(name).cast("double") / size
        # floor() gives a BIGINT, which would clip huge values. Those are whole numbers already.
        return F.when(F.abs(steps) < 2.0**53, F.floor(steps)).otherwise(steps) * size

    return (
        select_points(rows, x, y)
        .filter(is_finite(F.col("x")))
        .groupBy(
            lower_edge("x", width).alias("x_from"),
            lower_edge("y", height).alias("y_from"),
        )
        .agg(F.count("*").alias("points"))
    )


def sample_points(
    rows: DataFrame, group: str, x: str, y: str, size: int, seed: int = 0
) -> DataFrame:
    """Draw ``size`` different records per group, or all of a smaller one, with the group's ``population``.

    The records with the smallest hashes of their ids are taken, so the same table gives the same sample.
    """
    records = (
        rows.filter(F.isnotnull(group) & is_finite(F.col(x)) & is_finite(F.col(y)))
        .select("record_id", group, x, y)
        .distinct()
    )
    drawn = top_k(
        records, [group], [F.xxhash64(F.lit(seed), "record_id"), "record_id"], size
    )
    populations = records.groupBy(group).agg(F.count("*").alias("population"))
    return drawn.join(populations, group).select(*records.columns, "population")
