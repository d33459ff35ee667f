"""Predict outages from delay, loss and CPU load, which tend to rise in the preceding minutes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pollhouse.functions.numbers import clamp, non_negative, safe_divide
from pollhouse.functions.times import HOUR, MICROSECOND, epoch_micros, timestamp_ntz_lit
from pollhouse.models.registry import PRIOR_WEIGHT, ModelVersion
from pollhouse.operators.filters import filled
from pollhouse.operators.projection import literal_rows, union_by_name
from pollhouse.operators.running import history_slice, with_preceding_aggregates
from pollhouse.schemas import DOUBLE, FLAG, build_schema
from pollhouse.settings import DEFAULTS, Settings
from pollhouse.sources.inputs import Inputs, ParquetInputs
from pollhouse.sources.scratch import checkpoint_rows
from pollhouse.sources.warehouse import Warehouse
from pollhouse.views import is_down

NAME = "outage_risk"
HORIZON = timedelta(minutes=10)
FEATURES = (
    "delay_rise",
    "load_rise",
    "loss",
    "loss_before",
    "lately_down",
    "lately_polled",
)

_RISK_BINS = 10_000
_MAX_RISE = 3.0


def _build_timeline(response_samples: DataFrame, cpu_samples: DataFrame) -> DataFrame:
    """Merge both feeds into one row per node and timestamp, with log-scaled metrics."""
    responses = filled(response_samples.withColumn("down", is_down()), "down")
    source_cols = {
        "delay": "avg_response_time",
        "loss": "percent_loss",
        "load": "avg_load",
    }
    metrics = (
        F.log1p(F.max(non_negative(source))).alias(name)
        for name, source in source_cols.items()
    )
    return (
        filled(union_by_name(responses, cpu_samples), "node_id", "sample_ts")
        .groupBy("node_id", "sample_ts")
        .agg(F.max("down").alias("down"), *metrics)
        .withColumn("micros", epoch_micros("sample_ts"))
    )


def build_outage_examples(
    response_samples: DataFrame, cpu_samples: DataFrame
) -> DataFrame:
    """Build the features and ``goes_down`` label for each timestamp at which a node is up.

    The label is true if the node goes down within ``HORIZON``. Features use only the node's own
    history. Increases are relative to its historical mean, so that a slow satellite link and a
    fast local one are comparable.
    """
    micros = F.col("micros")
    down = F.col("down")
    horizon = HORIZON // MICROSECOND
    past_aggs = {
        **{f"{name}_sum": (F.sum, name) for name in ("delay", "load")},
        **{
            f"{name}_count": (F.sum, F.isnotnull(name).cast("int"))
            for name in ("delay", "load")
        },
        "last_cpu": (F.max, F.when(F.isnotnull("load"), F.struct(micros, "load"))),
        "last_poll": (F.max, F.when(F.isnotnull(down), F.struct(micros, "loss", down))),
        "last_down": (F.max, F.when(down, micros)),
    }
    future_aggs = {"next_down": (F.min, F.when(down, micros))}
    timeline = _build_timeline(response_samples, cpu_samples)
    time_slice = history_slice("sample_ts")
    timeline = with_preceding_aggregates(
        timeline, ["node_id"], [micros.desc()], -time_slice, future_aggs
    )
    timeline = with_preceding_aggregates(
        timeline, ["node_id"], [micros], time_slice, past_aggs
    )

    def diff_from_mean(name: str, current: Column) -> Column:
        return clamp(
            current - safe_divide(f"{name}_sum", f"{name}_count"), -_MAX_RISE, _MAX_RISE
        )

    def recency_decay(time_col: str) -> Column:
        return F.exp((F.col(time_col) - micros) / horizon)

    features = {
        "delay_rise": diff_from_mean("delay", F.col("delay")),
        "load_rise": diff_from_mean("load", F.coalesce("load", "last_cpu.load")),
        "loss": F.col("loss"),
        "loss_before": F.when(~F.col("last_poll.down"), F.col("last_poll.loss")),
        "lately_down": recency_decay("last_down"),
        # Outages can only be predicted, or even observed, on frequently polled nodes.
        "lately_polled": (micros - F.col("last_poll.micros") <= 2 * horizon).cast(
            "double"
        ),
    }
    return timeline.where(~down).select(
        "node_id",
        "sample_ts",
        F.coalesce(F.col("next_down") - micros <= horizon, F.lit(False)).alias(
            "goes_down"
        ),
        *(F.coalesce(features[name], F.lit(0.0)).alias(name) for name in FEATURES),
    )


def _assemble_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )


def fit_outage_risk(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the output of :func:`build_outage_examples`."""
    priors = literal_rows(
        examples.sparkSession,
        [(label, PRIOR_WEIGHT) for label in (False, True)],
        build_schema((FLAG, "goes_down"), (DOUBLE, "weight")),
    )
    train_df = union_by_name(examples.withColumn("weight", F.lit(1.0)), priors).fillna(
        0, FEATURES
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-4)
    return estimator.fit(
        _assemble_features(train_df).withColumn(
            "label", F.col("goes_down").cast("double")
        )
    )


def score_outage_risk(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Score each example, returning its predicted outage probability as ``risk``."""
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return model.transform(_assemble_features(examples)).select(
        "node_id", "sample_ts", "goes_down", risk
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute ROC AUC with risks binned to 4 decimal places; ``None`` if a class is absent."""
    bins = scored.groupBy(F.floor(F.col("risk") * _RISK_BINS)).agg(
        F.count_if("goes_down"), F.count_if(~F.col("goes_down"))
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(bins.collect()):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def predict_outages(inputs: Inputs, warehouse: Warehouse, now: datetime) -> DataFrame:
    """Train on earlier examples, then score those from the last hour whose label is known.

    The training data ends one horizon before that hour to prevent label leakage.
    """
    examples = checkpoint_rows(
        build_outage_examples(inputs["response_samples"], inputs["cpu_samples"])
    )
    sample_ts = F.col("sample_ts")
    eval_start = now - HOUR
    version = ModelVersion(warehouse, NAME)
    model = version.save(
        fit_outage_risk(
            examples.where(sample_ts < timestamp_ntz_lit(eval_start - HORIZON))
        )
    )
    eval_df = examples.where(
        sample_ts.between(
            timestamp_ntz_lit(eval_start), timestamp_ntz_lit(now - HORIZON)
        )
    )
    scored = warehouse.store(NAME, score_outage_risk(model, eval_df)).read()
    version.report(area_under_roc=area_under_roc(scored))
    return scored


def outage_early_warning(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    root: str | None = None,
) -> DataFrame:
    """Return each responding node's ten-minute outage probability and the actual outcome."""
    inputs = ParquetInputs(spark, data_dir)
    return predict_outages(inputs, Warehouse(spark, root), settings.run_time)
