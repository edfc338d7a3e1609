"""End-to-end word count, index and join pipelines, from input topics to output consumers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.jobs.links.live import read_partition_counts, run_two_hop_join
from keyloom.jobs.placement.index import run_inverted_index
from keyloom.jobs.topics.transfer import consume, create_temp_topic_prefix, produce
from keyloom.jobs.words.totals import run_word_count
from keyloom.sources.loads import split_by_offset
from keyloom.sources.tables import TEXT_TOPICS, read_records
from keyloom.sources.topics import FOLDER_SCHEME
from keyloom.sources.workspace import new_work_dir
from keyloom.streaming.runner import runs_until_stopped

COUNTS = "word_count_out"
LISTS = "pkcs_to_orgs"
LINKS = "org_to_lkc"


def run_jobs_and_consumers(
    spark: SparkSession,
    inputs: str,
    outputs: str,
    target: str,
    checkpoint: str,
    org_partitions: int | None = None,
    lkc_partitions: int | None = None,
) -> DataFrame:
    """Run the word count, index and join jobs on the available input, then consume each output.

    ``inputs`` and ``outputs`` are prefixes for the standard topic names, such as ``topic:/data/``
    or ``broker:prod.``. The consumers write their lines under ``target``. Returns the consumed
    records: the latest record for each word and pkc, and every link.
    """
    if runs_until_stopped(spark):
        raise ValueError(
            "these jobs take turns; to run them without end, start each on its own"
        )

    def get_job_locations(output: str, *sources: str) -> tuple[str, ...]:
        return (
            *(inputs + name for name in sources),
            outputs + output,
            f"{checkpoint}/jobs/{output}",
        )

    run_word_count(spark, *get_job_locations(COUNTS, "word_stream_in"))
    run_inverted_index(spark, *get_job_locations(LISTS, "orgs"))
    partition_counts = {
        "org_partitions": org_partitions,
        "lkc_partitions": lkc_partitions,
    }
    run_two_hop_join(
        spark, *get_job_locations(LINKS, "org_to_env", "env_to_lkc"), **partition_counts
    )

    def consume_topic(name: str) -> DataFrame:
        locations = outputs + name, f"{target}/{name}", f"{checkpoint}/consumers/{name}"
        lines = consume(spark, *locations, name, counts=name == COUNTS)
        if name != LINKS:
            latest_record = F.max_by(F.struct(*lines.columns), "log_offset")
            lines = (
                lines.groupBy("msg_key")
                .agg(latest_record.alias("last"))
                .select("last.*")
            )
        return lines.select(F.lit(name).alias("topic"), "*")

    return reduce(DataFrame.union, map(consume_topic, (COUNTS, LISTS, LINKS)))


def consume_job_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumed output of the three jobs, with the input produced in two loads."""
    work_dir = new_work_dir(spark, "job_outputs")
    return _produce_and_run_jobs(
        spark, data_dir, f"{FOLDER_SCHEME}{work_dir}/", work_dir, loads=2
    )


def live_broker_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run word count, index and join on new topics on the session's broker, and consume the output.

    Falls back to topic folders if the session has no broker configured; the ``transport`` column
    shows which was used.
    """
    work_dir = new_work_dir(spark, "live")
    prefix, transport = create_temp_topic_prefix(spark, work_dir)
    consumed = _produce_and_run_jobs(spark, data_dir, prefix, work_dir, loads=1)
    return consumed.withColumn("transport", F.lit(transport))


def _produce_and_run_jobs(
    spark: SparkSession, data_dir: str, prefix: str, work_dir: str, loads: int
) -> DataFrame:
    tables = {name: read_records(spark, data_dir, name) for name in TEXT_TOPICS}
    loads_by_topic = {
        name: split_by_offset(records, loads) for name, records in tables.items()
    }
    locations = prefix, prefix, f"{work_dir}/lines", f"{work_dir}/checkpoint"
    partition_counts = read_partition_counts(spark, data_dir)
    for i in range(loads):
        for name in TEXT_TOPICS:
            produce(loads_by_topic[name][i], prefix + name, f"load-{i}")
        consumed = run_jobs_and_consumers(spark, *locations, **partition_counts)
    return consumed
