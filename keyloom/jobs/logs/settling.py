"""Training and scoring for a model that predicts rebalance settle time.

Settle times have a long tail, so the model predicts medians, which minimise the absolute error.
Rebalances are grouped into a hierarchy of *cells* by protocol, whether any partition was revoked,
whether it is the run's first rebalance, and the log-scale revoked and moved counts. The prediction
is the median of the deepest cell with enough examples. The root and the first two splits are exempt
from that minimum, because those splits differ so much that any sample size is enough.

Training is deterministic and consists of a single aggregation into bounded-size histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.jobs.logs.events import ClientLog
from keyloom.jobs.logs.rebalances import measure_rebalances
from keyloom.plans.lineage import materialize, scratch_scope
from keyloom.plans.skew import lookup_join
from keyloom.sources.log_files import read_log_lines
from keyloom.sources.stored import StoredTable, replace_table
from keyloom.sources.tables import table_path
from keyloom.sources.workspace import new_work_dir

_MODEL_SCHEMA = (
    "held_out int, cell string, depth int, examples bigint, predicted_ms double"
)
_CELL_DEPTHS = 6
_WIDE_DEPTHS = 3
_MIN_EXAMPLES = 40
_BINS_PER_DOUBLING = 32
_NUM_FOLDS = 10
_NO_HOLDOUT_FOLD = -1


def run_settle_training(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Train on a fleet's logs and write ``model`` and out-of-fold ``predictions`` under ``target``.

    The saved model is trained on all runs. Each prediction comes from a model trained without
    that run, so its error estimates performance on unseen logs. Returns the predictions.
    """
    with scratch_scope():
        rebalances = measure_rebalances(ClientLog(read_log_lines(spark, source)))
        model, predictions = train_and_validate(rebalances)
        StoredTable(spark, f"{target}/model", _MODEL_SCHEMA).replace(model)
        return replace_table(predictions, f"{target}/predictions")


def run_settle_scoring(
    spark: SparkSession, source: str, model_path: str, target: str
) -> DataFrame:
    """Score every rebalance in ``source`` with a saved model and write the predictions."""
    with scratch_scope():
        rebalances = measure_rebalances(ClientLog(read_log_lines(spark, source)))
        scoring_input = materialize(
            rebalances.withColumn("held_out", F.lit(_NO_HOLDOUT_FOLD))
        )
        model_table = StoredTable(spark, model_path, _MODEL_SCHEMA)
        if not model_table.segments():
            raise FileNotFoundError(f"no model was saved in {model_path}")
        return replace_table(_predict(scoring_input, model_table.read()), target)


def settle_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settled rebalance in ``client_log_lines`` with its out-of-fold prediction."""
    source = table_path(data_dir, "client_log_lines")
    return run_settle_training(spark, source, new_work_dir(spark, "settle_model"))


def train_and_validate(rebalances: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a model trained on all settled rebalances, and predictions cross-validated by run."""
    settled = materialize(rebalances.filter("settle_ms IS NOT NULL"))
    # Give the first run its own fold so that, with two or more runs, every fold has training data.
    first_run_id = settled.agg(F.min("run_id")).first()[0]
    hashed_fold = F.pmod(F.xxhash64("run_id"), F.lit(_NUM_FOLDS)).cast("int")
    fold = F.when(F.col("run_id") == first_run_id, _NUM_FOLDS).otherwise(hashed_fold)
    models = materialize(_train(settled.withColumn("fold", fold)))
    predictions = _predict(settled.withColumn("held_out", fold), models)
    return models.filter(F.col("held_out") == _NO_HOLDOUT_FOLD), predictions


def _leaf_cell_path() -> Column:
    """Build a leaf path such as ``all/classic/true/false/3/1``; its prefixes are ancestor cells."""
    magnitudes = [F.ceil(F.log2(F.col(name) + 1)) for name in ("revoked", "moved")]
    features = [
        F.col("protocol"),
        F.col("revoked") > 0,
        F.col("rebalance_no") == 1,
        *magnitudes,
    ]
    return F.concat_ws(
        "/", F.lit("all"), *(feature.cast("string") for feature in features)
    )


def _explode_cell_hierarchy(df: DataFrame) -> DataFrame:
    exploded = df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), F.lit(_CELL_DEPTHS)))
    )
    return exploded.withColumn("cell", F.expr("substring_index(narrowest, '/', depth)"))


def _train(rebalances: DataFrame) -> DataFrame:
    """Train one model per held-out fold, plus one on the full dataset."""
    settle_ms = F.greatest("settle_ms", F.lit(0))
    histogram = rebalances.groupBy(
        "fold",
        _leaf_cell_path().alias("narrowest"),
        F.floor(F.log2(settle_ms + 1) * _BINS_PER_DOUBLING).alias("bin"),
    ).agg(F.count("*").alias("n"), F.sum(settle_ms.cast("decimal(28, 0)")).alias("ms"))
    held_out_fold = F.explode(F.sequence(F.lit(_NO_HOLDOUT_FOLD), F.lit(_NUM_FOLDS)))
    cell_window = Window.partitionBy("held_out", "cell")
    return (
        _explode_cell_hierarchy(histogram)
        .withColumn("held_out", held_out_fold)
        .filter("held_out <> fold")
        .groupBy("held_out", "cell", "depth", "bin")
        .agg(F.sum("n").alias("n"), F.sum("ms").alias("ms"))
        .withColumn("examples", F.sum("n").over(cell_window))
        .withColumn("rank", F.sum("n").over(cell_window.orderBy("bin")))
        .filter("2 * rank >= examples AND 2 * (rank - n) < examples")
        .filter((F.col("examples") >= _MIN_EXAMPLES) | (F.col("depth") <= _WIDE_DEPTHS))
        .selectExpr(
            "held_out", "cell", "depth", "examples", "double(ms) / n AS predicted_ms"
        )
    )


def _predict(rebalances: DataFrame, models: DataFrame) -> DataFrame:
    with_leaf = rebalances.withColumn("narrowest", _leaf_cell_path())
    cell_predictions = (
        _explode_cell_hierarchy(with_leaf.select("held_out", "narrowest").distinct())
        .join(models, ["held_out", "cell", "depth"])
        .groupBy("held_out", "narrowest")
        .agg(F.max_by("predicted_ms", "depth").alias("predicted_ms"))
    )
    scored = lookup_join(
        with_leaf, materialize(cell_predictions), ["held_out", "narrowest"], "left"
    )
    return scored.select("run_id", "rebalance_no", "settle_ms", "predicted_ms")
