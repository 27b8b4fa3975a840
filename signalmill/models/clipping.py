"""An outlier-robust GPS precision KPI, computed by iterative sigma clipping.

Each pass drops values more than a given number of standard deviations from the current mean, until a pass drops
nothing. Passes operate on each carrier's distinct values weighted by frequency, rather than on individual rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.operators.joins import lookup_join
from signalmill.operators.kpis import filter_provider, with_lowercase_operator
from signalmill.operators.reshape import union_by_name
from signalmill.session import materialize

KEY = "operator_lower"
RESULT_SCHEMA = f"{KEY} STRING, kept BIGINT, clipped_mean DOUBLE, passes BIGINT"
# Carriers with at most this many distinct values are clipped in a single task.
MAX_VALUES_PER_TASK = 5_000_000


def _clip_within_tasks(value_counts: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip carriers whose distinct values fit in a single task."""

    def clip(group: pa.Table) -> pa.Table:
        value = group["value"].to_numpy()
        weight = group["weight"].to_numpy()
        passes = 0
        while True:
            count = weight.sum()
            mean = np.average(value, weights=weight)
            threshold = sigmas * np.sqrt(
                np.dot(weight, (value - mean) ** 2) / max(count - 1, 1)
            )
            is_inlier = (value >= mean - threshold) & (value <= mean + threshold)
            if is_inlier.all():
                return pa.table(
                    {
                        KEY: group[KEY][:1],
                        "kept": [count],
                        "clipped_mean": [mean],
                        "passes": [passes],
                    }
                )
            value = value[is_inlier]
            weight = weight[is_inlier]
            passes = passes + 1

    return value_counts.groupBy(KEY).applyInArrow(clip, RESULT_SCHEMA)


def _run_clipping_pass(
    value_counts: DataFrame, bounds: DataFrame, sigmas: float
) -> DataFrame:
    """Compute statistics for the values between each carrier's ``low`` and ``high``, and tighten those bounds."""
    value, weight = F.col("value"), F.col("weight")
    # Centre on the approximate median to avoid catastrophic cancellation when values are far from zero.
    offset = value - F.col("typical")
    count = F.sum(weight)
    mean_offset = F.sum(weight * offset) / count
    sum_squares = F.greatest(
        F.sum(weight * offset * offset) - count * mean_offset * mean_offset, F.lit(0.0)
    )
    mean = F.col("typical") + mean_offset
    threshold = sigmas * F.sqrt(sum_squares / F.greatest(count - 1, F.lit(1)))
    has_no_outliers = (F.min(value) >= mean - threshold) & (
        F.max(value) <= mean + threshold
    )
    return (
        lookup_join(value_counts, bounds.select(KEY, "typical", "low", "high"), [KEY])
        .filter(value.between(F.col("low"), F.col("high")))
        .groupBy(KEY, "typical")
        .agg(
            count.alias("kept"),
            mean.alias("clipped_mean"),
            F.greatest(F.min(value), mean - threshold).alias("low"),
            F.least(F.max(value), mean + threshold).alias("high"),
            (has_no_outliers | (F.count("*") == 1)).alias("settled"),
        )
    )


def _clip_across_tasks(value_counts: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip carriers of any size. Inliers always form a range, so a pass is one scan and shuffles no values."""
    bounds = value_counts.groupBy(KEY).agg(
        F.percentile_approx("value", 0.5).alias("typical")
    )
    bounds = bounds.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    converged_dfs = []
    while not bounds.isEmpty():
        pass_stats = materialize(_run_clipping_pass(value_counts, bounds, sigmas))
        converged_dfs.append(
            pass_stats.filter("settled").withColumn("passes", F.lit(len(converged_dfs)))
        )
        bounds = pass_stats.filter("NOT settled")
    return union_by_name(*converged_dfs).select(KEY, "kept", "clipped_mean", "passes")


def clipped_precision(
    measurements: DataFrame,
    sigmas: float = 3,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return the count and mean of GPS precision values per lowercased carrier, before and after clipping.

    ``rounds`` is the number of passes that removed at least one value.
    """
    if sigmas < 1:
        raise ValueError(
            "Clipping at less than one standard deviation could remove every value."
        )
    gps_fixes = filter_provider(measurements).filter(
        F.isnotnull("operator") & is_finite(F.col("precision"))
    )
    value_counts = materialize(
        with_lowercase_operator(gps_fixes)
        .groupBy(KEY, F.col("precision").cast("double").alias("value"))
        .agg(F.count("*").alias("weight"))
    )
    carrier_stats = value_counts.groupBy(KEY).agg(
        F.count("*").alias("distinct_values"),
        F.sum("weight").alias("n"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("raw_mean"),
    )
    large_carriers = carrier_stats.filter(
        F.col("distinct_values") > max_values_per_task
    ).select(KEY)
    if large_carriers.isEmpty():
        clipped = _clip_within_tasks(value_counts, sigmas)
    else:
        clipped = union_by_name(
            _clip_within_tasks(
                lookup_join(value_counts, large_carriers, [KEY], "left_anti"), sigmas
            ),
            _clip_across_tasks(
                lookup_join(value_counts, large_carriers, [KEY], "left_semi"), sigmas
            ),
        )
    passes = F.col("passes").cast("int").alias("rounds")
    return carrier_stats.join(clipped, KEY).select(
        KEY, "n", "raw_mean", "kept", "clipped_mean", passes
    )
