"""Classifier that detects server incidents from the metrics of a single sample."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.sources.scratch import stage

# Incidents have a multiplicative effect on latency, tick time and packet loss, so those are log-transformed.
_FEATURES = [
    "ln(1 + least(tick_ms, 1e6))",
    "ln(1 + least(target_tick_ms, 1e6))",
    "ln(1 + least(aggregate(latency_ms, 0D, (total, one) -> total + one) / size(latency_ms), 1e6))",
    "ln(1 + least(array_max(latency_ms), 1e6))",
    "ln(1 + 100 * (packets_lost / packets_sent))",
    "cpu_pct",
    "memory_pct",
    "online_players",
]
# Just enough regularization to keep the coefficients finite when the classes are perfectly separable.
_REG_PARAM = 1e-3


def score_incidents(samples: DataFrame, held_out: Column) -> DataFrame:
    """Predict the incident `probability` of `held_out` samples using a logistic regression trained on the rest.

    If the training set has only one class, every probability is the training incident rate. If the
    training set is empty, every probability is 0.5.
    """
    features = [
        F.expr(f"double({expr}) AS feature_{i}") for i, expr in enumerate(_FEATURES)
    ]
    examples = stage(
        samples.select(
            *features, "run_id", "event_id", "incident", held_out.alias("held_out")
        )
    )
    feature_cols = examples.columns[: len(features)]
    training = examples.filter("NOT held_out").withColumn(
        "label", F.col("incident").cast("double")
    )

    incident_rate = training.select(F.avg("label")).first()[0]
    if incident_rate is not None and 0 < incident_rate < 1:
        vectors = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(training)
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-4).fit(vectors)
        # Scoring with a column expression uses codegen and avoids shipping the model to executors.
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(
                feature_cols, model.coefficients.toArray(), strict=True
            )
        )
        probability = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    else:
        probability = F.lit(0.5 if incident_rate is None else incident_rate)
    return examples.filter("held_out").select(
        "run_id", "event_id", "incident", probability.alias("probability")
    )
