"""Models that impute a record's missing signal, status or location provider.

Each model trains on labelled records that arrived before a cutoff and scores the rest, so later labels serve as a
holdout set. Features are hashed into a fixed-length vector: model size does not grow with the number of carriers
or postal codes, and null or unseen values have negligible effect. Records with identical features are aggregated
into weighted rows before fitting, so training iterates over those rows rather than the full archive.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalmill.functions.numbers import is_finite
from signalmill.functions.text import repaired_postal_code
from signalmill.functions.times import time_literal
from signalmill.operators.kpis import is_down
from signalmill.schemas import PROVIDERS
from signalmill.session import materialize

# Signal labels are winsorized at these quantiles so sentinel values and readings in other units do not skew the fit.
SIGNAL_QUANTILES = (0.01, 0.99)
# L2 penalty, relative to the loss summed over all records. It shrinks the coefficients of rare values.
PENALTY = 2.0
# Hashed feature vector sizes for models with and without postal codes.
WIDE, NARROW = 2**17, 2**14
# Training stops when the loss changes by less than the tolerance. Reaching the iteration limit is an error.
CONVERGENCE_PARAMS = {"tol": 1e-6, "maxIter": 1000}


def _log_scale_bucket(col_name: str, buckets_per_doubling: int) -> Column:
    """Bucket a numeric column on a log scale, so sentinel values and readings in other units get separate buckets."""
    value = F.col(col_name)
    return F.when(
        is_finite(value),
        F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * buckets_per_doubling),
    )


def _condition_features() -> dict[str, Column]:
    return {"network": F.col("network"), "activity": F.col("activity")}


def _normalized_carrier() -> Column:
    return F.lower(F.trim("operator"))


def _split_train_and_score(
    measurements: DataFrame,
    cutoff: datetime,
    label: Column,
    features: Mapping[str, Column],
) -> tuple[DataFrame, DataFrame]:
    """Return deduplicated training and scoring sets with ``record_id``, ``label`` and the feature columns."""
    is_training = (F.col("arrived_at") < time_literal(cutoff)) & label.isNotNull()
    columns = [
        label.alias("label"),
        *(value.cast("string").alias(name) for name, value in features.items()),
    ]
    train_df, scoring_df = (
        measurements.filter(condition) for condition in (is_training, ~is_training)
    )
    return (
        train_df.select("record_id", *columns).distinct(),
        scoring_df.select("record_id", *columns).distinct(),
    )


def _deduplicate_with_weights(train_df: DataFrame) -> DataFrame:
    """Deduplicate training records by label and features, storing the record count in ``weight``."""
    return materialize(
        train_df.groupBy(train_df.drop("record_id").columns).agg(
            F.count("*").alias("weight")
        )
    )


def _fit_and_score(
    estimator: Estimator, train_df: DataFrame, scoring_df: DataFrame, num_features: int
) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=train_df.drop("label", "weight").columns,
        outputCol="features",
        numFeatures=num_features,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    if (
        estimator.hasParam("maxIter")
        and model.stages[-1].summary.totalIterations >= estimator.getMaxIter()
    ):
        raise ArithmeticError(
            f"The model did not converge in {estimator.getMaxIter()} iterations."
        )
    return model.transform(scoring_df)


def estimate_signal(measurements: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``actual_signal`` and ``predicted_signal`` for non-training records, using ridge regression."""
    area = repaired_postal_code(F.col("postal_code"))
    features = {
        "carrier": _normalized_carrier(),
        "area": area,
        "status": F.lower("status"),
        **_condition_features(),
    }
    signal = F.when(is_finite(F.col("signal")), F.col("signal").cast("double"))
    train_df, scoring_df = _split_train_and_score(
        measurements, cutoff, signal, features
    )
    train_df = materialize(train_df.drop("record_id"))
    count, bounds = train_df.agg(
        F.count("*"), F.percentile_approx("label", list(SIGNAL_QUANTILES))
    ).first()
    low, high = bounds or (0.0, 0.0)
    clipped = F.least(F.greatest("label", F.lit(low)), F.lit(high))
    # Least squares only needs the mean label and record count for each distinct feature combination.
    weighted_df = materialize(
        train_df.groupBy(*features).agg(
            F.avg(clipped).alias("label"), F.count("*").alias("weight")
        )
    )
    mean, stddev = weighted_df.agg(F.avg("label"), F.stddev_pop("label")).first()
    if stddev:
        # MLlib averages the loss over the records and divides the penalty by the label standard deviation.
        reg_param = PENALTY * stddev / count
        estimator = LinearRegression(
            regParam=reg_param,
            standardization=False,
            weightCol="weight",
            **CONVERGENCE_PARAMS,
        )
        scored = _fit_and_score(estimator, weighted_df, scoring_df, WIDE)
    else:
        scored = scoring_df.withColumn("prediction", F.lit(mean or 0.0))
    return scored.select("record_id", "label", "prediction").toDF(
        "record_id", "actual_signal", "predicted_signal"
    )


def score_outages(measurements: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``is_down`` and ``down_probability`` for non-training records, using logistic regression.

    Postal code is not a feature because an area's past outages do not predict future ones.
    """
    features = {
        "carrier": _normalized_carrier(),
        "signal_band": _log_scale_bucket("signal", 3),
        **_condition_features(),
    }
    train_df, scoring_df = _split_train_and_score(
        measurements, cutoff, is_down().cast("double"), features
    )
    weighted_df = _deduplicate_with_weights(train_df)
    count, down_count = weighted_df.agg(
        F.sum("weight"), F.sum(F.col("weight") * F.col("label"))
    ).first()
    if count and 0 < down_count < count:
        estimator = LogisticRegression(
            regParam=PENALTY / count,
            standardization=False,
            weightCol="weight",
            **CONVERGENCE_PARAMS,
        )
        scoring_df = _fit_and_score(estimator, weighted_df, scoring_df, NARROW)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit(down_count / count if count else 0.0)
    return scoring_df.select(
        "record_id",
        (F.col("label") == 1).alias("is_down"),
        probability.alias("down_probability"),
    )


def infer_providers(measurements: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``known_provider`` and ``predicted_provider`` for non-training records, using naive Bayes.

    Each location provider has a characteristic error, so precision is by far the most predictive feature.
    """
    provider_names = F.lit(list(PROVIDERS))
    label = (
        F.nullif(F.array_position(provider_names, F.col("provider")), F.lit(0)) - 1
    ).cast("double")
    train_df, scoring_df = _split_train_and_score(
        measurements,
        cutoff,
        label,
        {"precision_band": _log_scale_bucket("precision", 4), **_condition_features()},
    )
    weighted_df = _deduplicate_with_weights(train_df)
    # The model's class indices cover only the providers present in the training data.
    seen_providers = [
        PROVIDERS[int(row.label)]
        for row in sorted(weighted_df.select("label").distinct().collect())
    ]
    if len(seen_providers) > 1:
        scoring_df = _fit_and_score(
            NaiveBayes(smoothing=0.01, weightCol="weight"),
            weighted_df,
            scoring_df,
            NARROW,
        )
        predicted = F.get(F.lit(seen_providers), F.col("prediction").cast("int"))
    else:
        predicted = F.lit((seen_providers or PROVIDERS)[0])
    actual = F.get(provider_names, F.col("label").cast("int"))
    return scoring_df.select(
        "record_id",
        actual.alias("known_provider"),
        predicted.alias("predicted_provider"),
    )
