"""Anomaly detection: rank runs by their deviation from the baseline for their protocol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.logs import layout
from keyloom.jobs.logs.events import ClientLog, is_kind
from keyloom.jobs.logs.layout import POSITION, REVOKE, STATE_CHANGE, SUBSCRIBE
from keyloom.jobs.logs.rebalances import measure_pauses
from keyloom.operators.quantiles import exact_quantiles
from keyloom.plans.lineage import materialize
from keyloom.plans.ordered import row_no, scan
from keyloom.plans.skew import lookup_join

# Maps each count metric to its rate denominator, which it is expected to scale linearly with.
_COUNT_METRICS = {
    "unfinished_pauses": "pauses",
    "state_changes": "rebalances",
    "warnings": "events",
    "errors": "events",
}
_DURATION_METRICS = ("typical_pause_ms", "max_pause_ms")

# Metrics are stored as fixed-point thousandths. The 10th to 90th percentile range of a normal
# distribution spans 2.563 standard deviations.
_UNIT = 1000
_STDDEVS_PER_QUANTILE_RANGE = 2.563
_MIN_STDDEV = {"count": 1.0, "duration": 0.1}


def profile_runs(log: ClientLog) -> DataFrame:
    """Return the protocol, counts and pause durations of each run with at least one event.

    A run with no subscribe event has the protocol ``unknown``.
    """
    events = materialize(log.group_events(SUBSCRIBE, REVOKE, POSITION, STATE_CHANGE))
    pauses = measure_pauses(log, events).select("run_id", "topic", "pause_ms")
    headers = layout.parse_headers(log.lines).filter(layout.is_header())
    subscribe_line = F.when(is_kind(SUBSCRIBE), F.col("line_no"))
    is_classic = F.min_by(F.col("protocol") == "classic", subscribe_line)
    # Less sensitive than the arithmetic mean to a single long pause, which the maximum captures.
    geometric_mean = F.expm1(F.avg(F.log1p(F.abs("pause_ms"))))
    return (
        events.unionByName(pauses, allowMissingColumns=True)
        .unionByName(headers.select("run_id", "line_no", "level").distinct(), True)
        .groupBy("run_id")
        .agg(
            F.when(is_classic, "classic")
            .when(~is_classic, "consumer")
            .otherwise("unknown")
            .alias("protocol"),
            F.count("level").alias("events"),
            F.count("protocol").alias("rebalances"),
            F.count("topic").alias("pauses"),
            (F.count("topic") - F.count("pause_ms")).alias("unfinished_pauses"),
            F.round(geometric_mean).cast("bigint").alias("typical_pause_ms"),
            F.max("pause_ms").alias("max_pause_ms"),
            F.count("state").alias("state_changes"),
            F.count_if(F.col("level") == "WARN").alias("warnings"),
            F.count_if(F.col("level").isin("ERROR", "FATAL")).alias("errors"),
        )
    )


def rank_runs(profiles: DataFrame) -> DataFrame:
    """Add an anomaly ``score``, its top contributing metric (``reason``) and a 1-based rank.

    Each metric is standardized using the median and quantile range of runs with the same
    protocol, both of which are robust to outliers. The score is the Euclidean norm of the
    resulting z-scores.
    """
    profiles = materialize(profiles)
    metrics = materialize(_normalize_metrics(profiles))
    baselines = exact_quantiles(
        metrics, ["protocol", "measure"], "value", low=10, middle=50, high=90
    )
    robust_stddev = F.greatest(
        (F.col("high") - F.col("low")) / _STDDEVS_PER_QUANTILE_RANGE, "least_deviation"
    )
    z_score = (F.abs(F.col("value") - F.col("middle")) / robust_stddev * _UNIT).cast(
        "bigint"
    )
    scores = (
        lookup_join(metrics, materialize(baselines), ["protocol", "measure"])
        .groupBy("run_id")
        .agg(
            (F.sqrt(F.sum(z_score * z_score)) / _UNIT).alias("score"),
            F.max(F.struct(z_score, "measure"))["measure"].alias("reason"),
        )
    )
    scored = materialize(
        profiles.join(scores, "run_id").withColumn("_order", -F.col("score"))
    )
    ranked = scan(scored, [], ["_order", "run_id"], run_rank=row_no())
    return ranked.select("run_rank", "run_id", "score", "reason", *profiles.columns[1:])


def unusual_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs in ``client_log_lines`` by descending anomaly score, with a reason for each."""
    return rank_runs(profile_runs(ClientLog.in_folder(spark, data_dir)))


def _normalize_metrics(profiles: DataFrame) -> DataFrame:
    """Unpivot to one row per run and metric, scaled so short and long runs have similar variance.

    Durations are log-transformed. Counts become Anscombe residuals against the count expected
    from the protocol's overall rate.
    """
    rates = profiles.groupBy("protocol").agg(
        *(
            F.try_divide(F.sum(name), F.sum(denominator)).alias(f"{name}_rate")
            for name, denominator in _COUNT_METRICS.items()
        )
    )

    def anscombe_transform(count: Column) -> Column:
        return 2 * F.sqrt(count + 3 / 8)

    def build_metric(name: str, kind: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("measure"),
            F.floor(value * _UNIT).alias("value"),
            F.lit(_MIN_STDDEV[kind] * _UNIT).alias("least_deviation"),
        )

    metric_structs = [
        build_metric(name, "duration", F.log1p(F.abs(name)))
        for name in _DURATION_METRICS
    ] + [
        build_metric(
            name,
            "count",
            anscombe_transform(F.col(name))
            - anscombe_transform(F.col(denominator) * F.col(f"{name}_rate")),
        )
        for name, denominator in _COUNT_METRICS.items()
    ]
    return (
        lookup_join(profiles, materialize(rates), ["protocol"])
        .select("run_id", "protocol", F.inline(F.array(*metric_structs)))
        .filter("value IS NOT NULL")
    )
