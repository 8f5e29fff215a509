"""Regression model of statement duration, used to detect unusually slow executions.

The model is ``ln(1 + duration) = intercept + slope * ln(1 + rows examined) + server offset``. The intercept and
slope are a fleet-wide least-squares fit. A server's offset is its mean residual, shrunk towards 0 for small samples,
so a slow server does not have all its statements flagged and an unseen server falls back to the fleet-wide fit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import zero_if_null
from fleettune.functions.times import TimestampLike, timestamp_literal
from fleettune.operators.joins import join_aggregate
from fleettune.sources.scratch import materialize
from fleettune.statements.log import deduplicate_statements

# Shrinkage strength: at this many runs, a server's own data has the same weight as the fleet-wide fit.
PRIOR_RUNS = 20
# Below this predictor variance, the slope would be dominated by floating-point error.
_MIN_VARIANCE = 1e-12


@dataclass(frozen=True)
class DurationModel:
    """Fitted regression coefficients and a DataFrame with one ``offset`` per ``instance_id``."""

    intercept: float
    slope: float
    offsets: DataFrame


def fit_duration_model(log: DataFrame) -> DurationModel | None:
    """Fit the model in one pass using per-server moments. Return None if the log has no valid runs."""
    runs = F.col("runs")
    log_rows = F.col("work")
    log_duration = F.col("actual_log")
    server_stats = materialize(
        _prepare_features(log)
        .groupBy("instance_id")
        .agg(
            F.count("*").alias("runs"),
            F.var_pop(log_rows).alias("variance"),
            F.covar_pop(log_rows, log_duration).alias("covariance"),
            F.avg(log_rows).alias("work"),
            F.avg(log_duration).alias("actual_log"),
        )
    )
    moments = (
        log_rows,
        log_duration,
        F.col("variance") + log_rows * log_rows,
        F.col("covariance") + log_rows * log_duration,
    )
    mean_x, mean_y, mean_xx, mean_xy = server_stats.agg(
        *[F.sum(runs * term) / F.sum(runs) for term in moments]
    ).first()
    if mean_x is None:
        return None

    variance = mean_xx - mean_x**2
    slope = (mean_xy - mean_x * mean_y) / variance if variance > _MIN_VARIANCE else 0.0
    intercept = mean_y - slope * mean_x
    offset = (log_duration - intercept - slope * log_rows) * runs / (runs + PRIOR_RUNS)
    return DurationModel(
        intercept, slope, server_stats.select("instance_id", offset.alias("offset"))
    )


def score_durations(
    log: DataFrame, model: DurationModel | None, factor: float = 10
) -> DataFrame:
    """Return each run's actual and predicted log duration, flagging runs over ``factor`` times the prediction."""
    features = _prepare_features(log)
    if model is None:
        features = features.filter(F.lit(False))
        predicted = F.lit(0.0)
    else:
        features = join_aggregate(features, model.offsets, ["instance_id"], "left")
        predicted = (
            model.intercept + model.slope * F.col("work") + zero_if_null("offset")
        )
    return features.select(
        "statement_id",
        "instance_id",
        "actual_log",
        predicted.alias("predicted_log"),
        (F.col("actual_log") - predicted > math.log(factor)).alias("unusually_slow"),
    )


def unusually_slow_runs(
    log: DataFrame, train_before: TimestampLike, factor: float = 10
) -> DataFrame:
    """Train on runs started before ``train_before`` and score all runs started at or after it."""
    is_training = F.col("started_at") < timestamp_literal(train_before)
    return score_durations(
        log.filter(~is_training), fit_duration_model(log.filter(is_training)), factor
    )


def _prepare_features(log: DataFrame) -> DataFrame:
    valid_runs = log.filter((F.col("duration_us") >= 0) & (F.col("rows_examined") >= 0))
    return deduplicate_statements(
        valid_runs, "instance_id", "duration_us", "rows_examined"
    ).withColumns(
        {"actual_log": F.log1p("duration_us"), "work": F.log1p("rows_examined")}
    )
