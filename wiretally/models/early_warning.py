"""Predict the risk that a host within its byte limit will exceed it in the next minute."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lag,
    least,
    lit,
    log,
    log1p,
    when,
)

from wiretally.functions.clock import DAY_MS, SECOND_MS, floor_to_multiple
from wiretally.functions.limits import LIMIT
from wiretally.operators.skew import range_sum
from wiretally.operators.states import rule_window, evaluate_rules, cumulative_window
from wiretally.storage.workspace import checkpoint_reliably

HORIZON_MS = 60 * SECOND_MS

_LABEL_COLUMN = "breach_follows"
_NON_FEATURE_COLUMNS = ("host_ip", "tick_ms", _LABEL_COLUMN)
_NO_LIMIT = 1e19


def _log_odds(positives: Column, trials: Column) -> Column:
    return log((positives + 0.5) / (trials - positives + 2))


def _log_seconds_since(timestamp_ms: Column) -> Column:
    return log1p(least(col("tick_ms") - timestamp_ms, lit(DAY_MS)) / SECOND_MS)


def _build_feature_columns() -> dict[str, Column]:
    """Build point-in-time features. To avoid leakage, labels are used only once their horizon has passed."""
    tick_window = rule_window()
    history_window = cumulative_window(tick_window)
    known_label_window = tick_window.rangeBetween(
        Window.unboundedPreceding, -HORIZON_MS
    )
    breached = col("breached")
    usage = col("fact_value")
    limit = greatest(least("limit_value", lit(_NO_LIMIT)), lit(0.0)) + 1
    headroom = greatest(limit - usage, lit(1.0))

    def scale_by_headroom(amount: Column) -> Column:
        return amount / (amount + headroom)

    def rolling_bytes(seconds: int) -> Column:
        return range_sum("bytes", tick_window, -(seconds - 1) * SECOND_MS, 0)

    return {
        "filled": usage / limit,
        "fullest_so_far": least(F.max(usage).over(history_window) / limit, lit(1.0)),
        "room": log(headroom),
        "period": log1p(least(greatest("period_s", lit(0)), lit(3600))),
        "this_second": scale_by_headroom(col("bytes")),
        "ten_such_seconds": scale_by_headroom(col("bytes") * 10.0),
        "last_ten_seconds": scale_by_headroom(rolling_bytes(10)),
        "last_minute": scale_by_headroom(rolling_bytes(60)),
        "ten_usual_seconds": scale_by_headroom(avg("bytes").over(history_window) * 10),
        "packets": log("packets"),
        "since_last_tick": _log_seconds_since(lag("tick_ms").over(tick_window)),
        "since_last_breach": _log_seconds_since(
            F.max(when(breached, col("tick_ms"))).over(history_window)
        ),
        "track_record": _log_odds(
            count_if(col(_LABEL_COLUMN) & ~breached).over(known_label_window),
            count_if(~breached).over(known_label_window),
        ),
    }


def build_labeled_examples(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the features and `breach_follows` label for each tick that is within its byte limit."""
    future_breaches = range_sum(
        col("breached").cast("int"), rule_window(), 1, HORIZON_MS
    )
    features = (column.alias(name) for name, column in _build_feature_columns().items())
    return (
        evaluate_rules(ticks, settings, [LIMIT])
        .withColumn(_LABEL_COLUMN, future_breaches > 0)
        .select(*_NON_FEATURE_COLUMNS, "breached", *features)
        .where(~col("breached"))
        .drop("breached")
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression to the output of `build_labeled_examples`.

    One all-zero example per class acts as a prior, so a model can be fitted even before the
    first breach has been observed.
    """
    feature_cols = [
        name for name in examples.columns if name not in _NON_FEATURE_COLUMNS
    ]
    prior_examples = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"),
        *(lit(0.0).alias(name) for name in feature_cols)
    )
    training_data = examples.select(
        col(_LABEL_COLUMN).cast("double").alias("label"), *feature_cols
    )
    stages = [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(training_data.unionByName(prior_examples))


def predict_risk(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Return `host_ip, tick_ms, breach_follows` with the predicted breach probability as `risk`."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(*_NON_FEATURE_COLUMNS, risk.alias("risk"))


def score_latest_day(
    ticks: DataFrame, settings: DataFrame, model_path: str
) -> DataFrame:
    """Train on the days before the latest UTC day in `ticks`, save the model, and score that day.

    Examples whose horizon extends into the latest day are excluded from training.
    """
    ticks = checkpoint_reliably(ticks)
    (day_start_ms,) = ticks.agg(floor_to_multiple(F.max("tick_ms") - 1, DAY_MS)).first()
    day_start_ms = day_start_ms or 0
    examples = checkpoint_reliably(build_labeled_examples(ticks, settings))
    model = train(examples.where(col("tick_ms") + HORIZON_MS <= day_start_ms))
    model.save(model_path)
    return predict_risk(examples.where(col("tick_ms") > day_start_ms), model)
