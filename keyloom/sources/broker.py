"""Read and write topics on a live broker using Spark's Kafka connector.

The caller provides connection and security settings. Every session setting
``spark.keyloom.broker.<name>`` is passed to the client as ``<name>``, for example
``bootstrap.servers``, ``security.protocol`` or ``sasl.jaas.config``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyloom import settings
from keyloom.functions.codecs import LOSSLESS_JSON_OPTIONS, decode_text, encode_text

CONNECTOR = "kafka"
FIELDS_HEADER = "keyloom.fields"

# Producer settings that require all in-sync replicas to acknowledge each record.
IDEMPOTENT_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.enable.idempotence": "true"}

# Fields that fall back to Kafka metadata columns when the producer sent no header.
_BROKER_FIELDS = {
    "topic": "topic",
    "partition_id": "partition",
    "log_offset": "offset",
    "ts": "timestamp",
}


def is_configured(spark: SparkSession) -> bool:
    """Return whether the session has bootstrap servers configured."""
    return bool(spark.conf.get(f"{settings.BROKER_PREFIX}bootstrap.servers", None))


class BrokerTopic:
    """A Kafka topic with the same interface as :class:`keyloom.sources.topics.FolderTopic`.

    Record fields are serialized as JSON in a single header. The connector does not support
    transactions, so a retried write may produce duplicates.

    A name ending in ``*`` matches all topics with that prefix. Each record is then routed to the
    topic named by the prefix plus its ``topic`` value, and to the partition in ``partition_id``.
    """

    def __init__(
        self, spark: SparkSession, name: str, fields: str = "", *, ordered: bool = True
    ):
        if not is_configured(spark):
            raise ValueError(
                f"set {settings.BROKER_PREFIX}bootstrap.servers to use topic {name}"
            )
        self.spark = spark
        self.name = name
        self._fields = StructType.fromDDL(fields) if fields else StructType()
        self._ordered = ordered
        self._prefix = name[:-1] if name.endswith("*") else None

    def reader_options(self) -> dict[str, str]:
        """Return connector options to subscribe from the earliest offset, using all cores."""
        subscription = {"subscribe": self.name}
        if self._prefix is not None:
            subscription = {"subscribePattern": f"{re.escape(self._prefix)}.*"}
        return {
            **self._client_options(),
            **subscription,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }

    def writer_options(self) -> dict[str, str]:
        """Return connector options to publish with ``acks=all``."""
        topic_option = {"topic": self.name} if self._prefix is None else {}
        return {**self._client_options(), **IDEMPOTENT_PRODUCER_OPTIONS, **topic_option}

    def has(self, write_id: str) -> bool:
        """Always return False, since the broker does not track write IDs."""
        return False

    def publish(self, records: DataFrame, write_id: str) -> None:
        """Publish records, partitioned by key.

        In an ``ordered`` topic, each key's records are sorted by their fields so that the latest
        is sent last. Records with a null key need no ordering and are spread across all tasks.
        """
        field_names = self._fields.names
        columns = [F.col("key_bytes").alias("key"), F.col("value_bytes").alias("value")]
        if field_names:
            header_value = encode_text(
                F.to_json(F.struct(*field_names), LOSSLESS_JSON_OPTIONS)
            )
            header = F.struct(
                F.lit(FIELDS_HEADER).alias("key"), header_value.alias("value")
            )
            columns.append(F.array(header).alias("headers"))
        if self._prefix is not None:
            records = records.repartition("topic", "partition_id").sortWithinPartitions(
                field_names
            )
            columns.append(F.concat(F.lit(self._prefix), "topic").alias("topic"))
            columns.append(F.col("partition_id").cast("int").alias("partition"))
        elif field_names and self._ordered:
            null_key_salt = F.when(
                F.isnull("key_bytes"), F.xxhash64("value_bytes", *field_names)
            )
            records = records.repartition(
                "key_bytes", null_key_salt
            ).sortWithinPartitions(field_names)
        self._send(records.select(columns))

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        return self._held().drop("offset")

    def latest(self) -> DataFrame:
        """Return the latest record for each key, by offset."""
        records = self._held()
        latest_record = F.max_by(F.struct("value_bytes", *self._fields.names), "offset")
        return (
            records.groupBy("key_bytes")
            .agg(latest_record.alias("last"))
            .select("key_bytes", "last.*")
        )

    def stream(self, *, uncut: bool = False) -> DataFrame:
        """Stream records from the earliest offset, or resume from the checkpoint.

        With ``uncut``, each micro-batch reads all available records, with no rate limit.
        """
        reader = self.spark.readStream.format(CONNECTOR).options(
            **self.reader_options()
        )
        if not uncut and (
            limit := self.spark.conf.get(settings.RECORDS_PER_BATCH, None)
        ):
            reader = reader.option("maxOffsetsPerTrigger", limit)
        return self._unpacked(reader.load()).drop("offset")

    def _send(self, rows: DataFrame) -> None:
        rows.write.format(CONNECTOR).mode("append").options(
            **self.writer_options()
        ).save()

    def _client_options(self) -> dict[str, str]:
        return {
            f"kafka.{name.removeprefix(settings.BROKER_PREFIX)}": value
            for name, value in self.spark.conf.getAll.items()
            if name.startswith(settings.BROKER_PREFIX)
        }

    def _held(self) -> DataFrame:
        reader = self.spark.read.format(CONNECTOR).options(**self.reader_options())
        return self._unpacked(reader.load())

    def _unpacked(self, kafka_df: DataFrame) -> DataFrame:
        if self._fields.names:
            header = F.get(
                F.filter("headers", lambda entry: entry["key"] == FIELDS_HEADER), 0
            )
            parsed = F.from_json(
                decode_text(header["value"]), self._fields, LOSSLESS_JSON_OPTIONS
            )
            kafka_df = kafka_df.withColumn("sent", parsed)
        fields = [
            F.coalesce(
                f"sent.{field.name}", _BROKER_FIELDS.get(field.name, F.lit(None))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in self._fields
        ]
        return kafka_df.select(
            F.col("key").alias("key_bytes"),
            F.col("value").alias("value_bytes"),
            *fields,
            "offset",
        )
