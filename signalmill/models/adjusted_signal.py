"""Carrier signal comparison that controls for the areas in which each carrier was measured.

Signal is modelled as a carrier effect plus a postal code offset, fitted by least squares with an L2 penalty
of 1 on the offsets. Given the carrier effects, a postal code's optimal offset is its residual sum divided by
(row count + 1). Substituting this back leaves one linear equation per carrier::

    (diag(n) - C' diag(shrink) C) effects = target

where ``n`` is the row count per carrier, ``C`` is the row count per postal code and carrier, and ``shrink`` is
1 / (postal code row count + 1). After the initial aggregation, the solver reads only ``C``, not the measurements.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.session import materialize

TOLERANCE = 1e-11
MAX_ITERATIONS = 500


def _cells(measurements: DataFrame) -> DataFrame:
    """Aggregate by postal code and carrier, adding the ``shrink`` factor and each cell's contribution to ``target``."""
    area_window = Window.partitionBy("postal_code")
    area_offset = F.sum("signal_sum").over(area_window) * F.col("shrink")
    return (
        measurements.dropna(subset=["operator", "postal_code"])
        .filter(is_finite(F.col("signal")))
        .groupBy("postal_code", "operator")
        .agg(F.count("*").alias("cell_rows"), F.sum("signal").alias("signal_sum"))
        .withColumn("shrink", 1 / (F.sum("cell_rows").over(area_window) + 1))
        .withColumn("target", F.col("signal_sum") - F.col("cell_rows") * area_offset)
    )


def _with_matrix_vector_product(state: DataFrame, cells: DataFrame) -> DataFrame:
    """Add a ``product`` column: the system matrix multiplied by the ``direction`` vector."""
    area_weighted_sum = F.sum(F.col("cell_rows") * F.col("direction")).over(
        Window.partitionBy("postal_code")
    )
    overlaps = (
        cells.join(state.select("operator", "direction"), "operator")
        .withColumn("overlap", F.col("cell_rows") * F.col("shrink") * area_weighted_sum)
        .groupBy("operator")
        .agg(F.sum("overlap").alias("overlap"))
    )
    product = F.col("n") * F.col("direction") - F.col("overlap")
    return (
        state.join(overlaps, "operator").withColumn("product", product).drop("overlap")
    )


def _solve_conjugate_gradient(cells: DataFrame, carriers: DataFrame) -> DataFrame:
    """Solve the system by conjugate gradients (Hestenes and Stiefel, 1952), preconditioned with ``diag(n)``.

    Vectors are stored as columns. Each iteration scans the cells once and runs one aggregation over the carriers.
    """
    n, direction, residual, product = map(
        F.col, ("n", "direction", "residual", "product")
    )
    state = carriers.withColumns(
        {
            "adjusted_signal": F.lit(0.0),
            "residual": F.col("target"),
            "direction": F.col("target") / n,
        }
    )
    terms = [
        F.col("target") ** 2 / n,
        residual**2 / n,
        direction * product,
        residual * product / n,
        product**2 / n,
    ]
    for _ in range(MAX_ITERATIONS):
        state = materialize(_with_matrix_vector_product(state, cells))
        initial_error, error, curvature, cross, square = state.agg(
            *(F.zeroifnull(F.sum(t)) for t in terms)
        ).first()
        if error <= initial_error * TOLERANCE**2:
            return state
        step = error / curvature
        next_error = max(error - 2 * step * cross + step**2 * square, 0)
        state = state.withColumns(
            {
                "adjusted_signal": F.col("adjusted_signal") + step * direction,
                "residual": residual - step * product,
            }
        ).withColumn("direction", residual / n + next_error / error * direction)
    raise ArithmeticError(
        f"The carrier levels did not settle in {MAX_ITERATIONS} iterations."
    )


def area_adjusted_signal(measurements: DataFrame) -> DataFrame:
    """Return each carrier's row count ``n``, unadjusted mean ``raw_signal`` and fitted effect ``adjusted_signal``."""
    cells = materialize(_cells(measurements))
    carriers = cells.groupBy("operator").agg(
        F.sum("cell_rows").alias("n"),
        (F.sum("signal_sum") / F.sum("cell_rows")).alias("raw_signal"),
        F.sum("target").alias("target"),
    )
    return _solve_conjugate_gradient(cells, carriers).select(
        "operator", "n", "raw_signal", "adjusted_signal"
    )
