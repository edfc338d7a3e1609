"""Tests for broker connector options, writes and reads.

No broker is required. The connector is stubbed with Parquet files that have the same columns.
"""

from itertools import count

import pytest
from pyspark.sql import functions as F

from keyloom import settings
from keyloom.jobs.topics import chained, mirror, transfer, wire
from keyloom.jobs.topics import sql as topics_sql
from keyloom.jobs.words.totals import run_word_count
from keyloom.sources import broker
from keyloom.sources.tables import TEXT_TOPICS, read_records, read_topics, table_path
from keyloom.sources.topics import (
    RECORD_FIELDS,
    from_text_topic,
    open_topic,
    to_text_topic,
)
from tests.support import assert_matches_sql, at, to_multiset, load

# The address and credentials are dummy test values.
CLIENT_CONFIG = {
    "bootstrap.servers": "broker.invalid:9092",
    "sasl.jaas.config": "made-up",
    "acks": "0",
}


@pytest.fixture
def configured(spark):
    broker_conf = {
        settings.BROKER_PREFIX + name: value for name, value in CLIENT_CONFIG.items()
    }
    with settings.overridden(
        spark, {**broker_conf, "spark.sql.streaming.schemaInference": "true"}
    ):
        yield


@pytest.fixture
def connect_to(configured, monkeypatch):
    def connect(directory):
        monkeypatch.setattr(broker, "CONNECTOR", "parquet")
        monkeypatch.setattr(
            broker.BrokerTopic, "_client_options", lambda _: {"path": str(directory)}
        )

    return connect


@pytest.fixture
def stand_in(configured, monkeypatch, tmp_path):
    """Fake a broker with one directory per topic or topic prefix, assigning offsets on write."""
    write_counter = count()

    def get_topic_dir(topic):
        return str(tmp_path / "broker" / topic.name.rstrip("*"))

    def fake_send(topic, df):
        offset = F.monotonically_increasing_id() + (next(write_counter) << 45)
        defaults = {
            "topic": F.lit(topic.name),
            "partition": F.lit(0),
            "timestamp": F.lit(at(9)),
        }
        missing_columns = {
            name: value for name, value in defaults.items() if name not in df.columns
        }
        if "headers" not in df.columns:
            missing_columns["headers"] = F.lit(None).cast(
                "array<struct<key: string, value: binary>>"
            )
        df.withColumns(missing_columns | {"offset": offset}).write.mode(
            "append"
        ).parquet(get_topic_dir(topic))

    monkeypatch.setattr(broker, "CONNECTOR", "parquet")
    monkeypatch.setattr(
        broker.BrokerTopic, "_client_options", lambda t: {"path": get_topic_dir(t)}
    )
    monkeypatch.setattr(broker.BrokerTopic, "_send", fake_send)


def with_broker_metadata(sent_df):
    offset = F.monotonically_increasing_id()
    return sent_df.withColumns(
        {"partition": F.lit(3), "offset": offset, "timestamp": F.lit(at(9))}
    )


def write_external_records(spark, directory, *rows):
    sent_df = spark.createDataFrame(rows, "key binary, value binary").coalesce(1)
    null_headers = F.lit(None).cast("array<struct<key: string, value: binary>>")
    with_broker_metadata(sent_df).withColumn("headers", null_headers).write.parquet(
        str(directory)
    )


def test_broker_topic_requires_bootstrap_servers(spark):
    with pytest.raises(ValueError, match="bootstrap.servers"):
        open_topic(spark, "broker:orgs")


def test_connector_options_include_client_config(spark, configured):
    topic = open_topic(spark, "broker:orgs")
    reader_options = topic.reader_options()
    writer_options = topic.writer_options()
    assert (reader_options["subscribe"], reader_options["startingOffsets"]) == (
        "orgs",
        "earliest",
    )
    assert (writer_options["topic"], writer_options["kafka.acks"]) == ("orgs", "all")
    for options in (reader_options, writer_options):
        assert options["kafka.bootstrap.servers"] == CLIENT_CONFIG["bootstrap.servers"]
        assert options["kafka.sasl.jaas.config"] == CLIENT_CONFIG["sasl.jaas.config"]


def test_round_trip_preserves_record_fields(spark, odd_dir, tmp_path, connect_to):
    records_df = read_records(spark, odd_dir, "orgs")
    topic = open_topic(spark, "broker:orgs", RECORD_FIELDS)
    connect_to(tmp_path / "sent")
    topic.publish(to_text_topic(records_df), "load")
    sent_df = spark.read.parquet(str(tmp_path / "sent"))
    assert sent_df.schema.simpleString() == (
        "struct<key:binary,value:binary,headers:array<struct<key:string,value:binary>>>"
    )

    with_broker_metadata(sent_df).write.parquet(str(tmp_path / "received"))
    connect_to(tmp_path / "received")
    assert to_multiset(
        from_text_topic(topic.read()).select(records_df.columns)
    ) == to_multiset(records_df)


def test_records_with_same_key_are_published_sorted_by_fields(
    spark, tmp_path, connect_to
):
    versions_df = spark.range(50, 0, -1, 4).selectExpr(
        "'k' msg_key", "string(id) msg_value", "id"
    )
    connect_to(tmp_path)
    open_topic(spark, "broker:lists", "id bigint").publish(
        to_text_topic(versions_df), "load"
    )
    sent_rows = spark.read.parquet(str(tmp_path)).collect()
    assert [int(row.value) for row in sent_rows] == list(range(1, 51))


def test_external_records_use_broker_partition_offset_and_timestamp(
    spark, tmp_path, connect_to
):
    write_external_records(spark, tmp_path / "in", (b"k", b"old"), (b"k", b"new"))
    connect_to(tmp_path / "in")
    topic = open_topic(spark, "broker:in", RECORD_FIELDS)
    assert to_multiset(topic.latest()) == to_multiset([(b"k", b"new", 3, 1, at(9))])


def test_job_reads_from_broker(spark, tmp_path, connect_to):
    write_external_records(
        spark, tmp_path / "in", (b"k", b"To be, or"), (None, b"not to be")
    )
    connect_to(tmp_path / "in")
    counts_df = run_word_count(
        spark, "broker:in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    )
    assert dict(counts_df.collect()) == {"to": 2, "be": 2, "or": 1, "not": 1}


def test_delivery_check_falls_back_to_folders_without_broker_config(spark, odd_dir):
    row_counts = {name: len(load(odd_dir, name)) for name in TEXT_TOPICS}
    assert to_multiset(transfer.delivery_check(spark, odd_dir)) == to_multiset(
        (name, row_count, row_count, 0, 0, "folder")
        for name, row_count in row_counts.items()
    )


def test_delivery_report_counts_lost_and_altered_records(spark, odd_dir):
    sent_df = read_topics(spark, odd_dir, ["orgs"]).filter(
        "partition_id = 9 AND log_offset < 4"
    )
    altered_value = F.expr("if(log_offset = 1, 'other', msg_value)")
    received_df = sent_df.filter("log_offset > 0").withColumn(
        "msg_value", altered_value
    )
    assert to_multiset(
        transfer.build_delivery_report(sent_df, received_df)
    ) == to_multiset([("orgs", 4, 3, 2, 1)])


def test_all_three_jobs_can_rerun_on_same_broker(spark, odd_dir, stand_in):
    for _ in range(2):
        consumed_df = chained.live_broker_io(spark, odd_dir).filter(
            "transport = 'broker'"
        )
        actual_df = consumed_df.drop("partition_id", "log_offset", "transport")
        assert_matches_sql(actual_df, odd_dir, topics_sql.CONSUMED_JOB_OUTPUTS)


def test_raw_topics_are_mirrored_to_and_consumed_from_broker(
    spark, odd_dir, tmp_path, stand_in
):
    source = table_path(odd_dir, "wire_records")
    mirrored_df = mirror.run_raw_mirror(
        spark, source, "broker:copy.*", f"{tmp_path}/mirror"
    )
    sent_df = spark.read.parquet(f"{tmp_path}/broker/copy.").select(
        "topic", "partition"
    )
    assert to_multiset(sent_df) == to_multiset(
        mirrored_df.selectExpr("'copy.' || topic", "partition_id")
    )
    assert (
        open_topic(spark, "broker:copy.*").reader_options()["subscribePattern"]
        == r"copy\..*"
    )

    latest_df = wire.run_changelog_table(
        spark, "broker:copy.*", f"{tmp_path}/out", f"{tmp_path}/job"
    )
    assert_matches_sql(latest_df, odd_dir, topics_sql.CHANGELOG_TO_TABLE)
