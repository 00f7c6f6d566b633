"""The alerts topic, backed by either Kafka or a folder of Parquet files.

Records have no key, and each `value` holds the text of one message.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from wiretally.functions.messages import message_body, message_fields
from wiretally.sinks.tables import FolderWriter
from wiretally.storage.files import Files

# The topic and brokers that subscribers read alerts from by default.
DEFAULT_TOPIC = "alerts"
DEFAULT_BROKERS = "localhost:9092"

_RECORD_SCHEMA = "topic string, value string"


def to_topic_records(
    df: DataFrame, message: Column, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Convert rows to the `topic, value` format expected by Spark's Kafka connector."""
    return df.select(lit(topic).alias("topic"), message.alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet in `folder/name`, with a single streaming writer and exactly-once delivery."""

    folder: str
    name: str = DEFAULT_TOPIC

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def publishing(self, df: DataFrame, message: Column) -> FolderWriter:
        """Return a writer that appends each row's `message` to the folder."""
        records_df = to_topic_records(df, message, self.name)
        return FolderWriter(records_df.writeStream.format("parquet"), self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the `value` of every record. The subscriber can start before the publisher."""
        Files(spark, self.path).make_folder(self.path)
        return (
            spark.readStream.schema(_RECORD_SCHEMA).parquet(self.path).select("value")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the `value` of every record published so far."""
        return spark.read.schema(_RECORD_SCHEMA).parquet(self.path).select("value")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    A batch succeeds only when all replicas have acknowledged its records. `client` holds
    additional Kafka client properties, such as authentication settings.
    """

    brokers: str = DEFAULT_BROKERS
    name: str = DEFAULT_TOPIC
    client: Mapping[str, str] = field(default_factory=dict)

    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self._connection(),
        }

    def consumer_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self._connection(),
        }

    def publishing(self, df: DataFrame, message: Column) -> DataStreamWriter:
        """Return a writer that sends each row's `message` to the broker."""
        records_df = to_topic_records(df, message, self.name)
        return records_df.writeStream.format("kafka").options(**self.producer_options())

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the `value` of every record."""
        records_df = (
            spark.readStream.format("kafka").options(**self.consumer_options()).load()
        )
        return records_df.select(col("value").cast("string"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the `value` of every record still retained by the broker."""
        records_df = (
            spark.read.format("kafka").options(**self.consumer_options()).load()
        )
        return records_df.select(col("value").cast("string"))

    def _connection(self) -> dict[str, str]:
        properties = {"bootstrap.servers": self.brokers, **self.client}
        return {f"kafka.{name}": value for name, value in properties.items()}


Topic = FolderTopic | KafkaTopic


def read_published_alerts(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return the parsed fields and `body` of each alert that a monitor has published to `topic`."""
    message = col("value")
    return topic.read(spark).select(
        *message_fields(message), message_body(message).alias("body")
    )
