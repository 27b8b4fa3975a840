"""Cluster postal codes into quality tiers using k-means on mean signal strength and outage rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.operators.kpis import is_down
from signalmill.session import materialize

FEATURE_COLUMNS = ("avg_signal_strength", "down_share")
MAX_STARTS, MAX_ITERATIONS = 10, 300


def _with_standardized_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector, standardized to mean 0 and variance 1 so that neither feature dominates."""
    stats = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURE_COLUMNS)
    ).first()
    z_scores = (
        (F.col(name) - mean) / std if std else F.lit(0.0)
        for name, (mean, std) in zip(FEATURE_COLUMNS, stats)
    )
    return df.withColumn("features", array_to_vector(F.array(*z_scores)))


def _fit_kmeans(points: DataFrame, k: int) -> tuple[KMeansModel, list[int]]:
    """Fit k-means to distinct weighted points. Return the model and its cluster IDs by descending mean signal."""
    mean_signal = F.sum(F.col("avg_signal_strength") * F.col("count")) / F.sum("count")
    # K-means occasionally produces an empty cluster, so retry with a different seed.
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=k,
            initSteps=k,
            maxIter=MAX_ITERATIONS,
            tol=1e-3,
            seed=seed,
            weightCol="count",
        ).fit(points)
        clusters = (
            model.transform(points)
            .groupBy("prediction")
            .agg(mean_signal.alias("signal"))
            .collect()
        )
        if len(clusters) == k and model.summary.numIter < MAX_ITERATIONS:
            return model, [
                cluster.prediction
                for cluster in sorted(clusters, key=lambda c: (-c.signal, c.prediction))
            ]
    raise ArithmeticError(
        f"K-means did not settle on {k} tiers in {MAX_STARTS} starts."
    )


def quality_tiers(
    measurements: DataFrame, num_tiers: int = 4, min_rows: int = 10
) -> DataFrame:
    """Return the features and ``tier`` of each postal code with enough valid rows. Tier 1 has the best signal."""
    postal_stats = materialize(
        measurements.dropna(subset=["postal_code", "status"])
        .filter(is_finite(F.col("signal")))
        .groupBy("postal_code")
        .agg(
            F.count("*").alias("n"),
            F.avg("signal").alias("avg_signal_strength"),
            F.avg(is_down().cast("int")).alias("down_share"),
        )
        .filter(F.col("n") >= min_rows)
    )
    k = len(postal_stats.select(*FEATURE_COLUMNS).distinct().take(num_tiers))
    if k < 2:
        return postal_stats.withColumn("tier", F.lit(1))
    scaled_df = _with_standardized_features(postal_stats)
    # Deduplicate feature vectors into weighted points so that initialization picks distinct centroids where possible.
    points = materialize(
        scaled_df.groupBy(*FEATURE_COLUMNS, "features")
        .count()
        .sortWithinPartitions(*FEATURE_COLUMNS)
    )
    model, ranked_clusters = _fit_kmeans(points, k)
    tier = F.array_position(F.lit(ranked_clusters), F.col("prediction")).cast("int")
    return model.transform(scaled_df).select(*postal_stats.columns, tier.alias("tier"))
