"""Reading and writing event topics.

The transport is a Spark data source: ``kafka`` on a cluster with the Kafka
connector, or a file format (``parquet``, ``json``) holding topic records
``(topic, partition, offset, key, value, timestamp)``. The same functions
take batch or streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from secmaster import schemas
from secmaster.operators.events import to_records

_RECORD_COLUMNS = [f.name for f in schemas.TOPIC_RECORD_SCHEMA.fields]


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(F.col("topic"), F.col("partition").cast("int"), F.col("offset").cast("bigint"),
                     F.col("key").cast("string"), F.col("value").cast("string"), F.col("timestamp"))


def read_topic(spark: SparkSession, topic_names: Sequence[str] | None, fmt: str, path: str | None = None,
               options: dict[str, str] | None = None, streaming: bool = False) -> DataFrame:
    """Records of the chosen topics, unchanged, as a batch or a streaming DataFrame.

    With ``fmt="kafka"`` the topics are subscribed through the connector;
    with a file format the records are read from ``path`` (a folder or a
    glob) and filtered by topic, which the Parquet scan can push down.
    ``topic_names=None`` reads every topic.
    """
    opts = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        if topic_names is None:
            opts.setdefault("subscribePattern", ".*")
        else:
            opts.setdefault("subscribe", ",".join(topic_names))
        return _from_kafka(reader.format("kafka").options(**kafka_options(opts)).load())
    df = reader.format(fmt).schema(schemas.TOPIC_RECORD_SCHEMA).options(**opts).load(path)
    if topic_names is not None:
        df = df.filter(F.col("topic").isin(list(topic_names)))
    return df.select(*_RECORD_COLUMNS)


def kafka_options(options: dict[str, str]) -> dict[str, str]:
    """Reader options; batches and new streams alike start at the first record unless told otherwise."""
    return {"startingOffsets": "earliest"} | options


def write_topic(events: DataFrame, topic: str, fmt: str, path: str | None = None, *,
                class_name: str, service: str, application: str, source_uuid: str,
                options: dict[str, str] | None = None,
                checkpoint: str | None = None) -> StreamingQuery | None:
    """Stamp events with their source, serialise them and write them to ``topic``.

    Batch input is appended; streaming input starts a query (drained with
    ``availableNow``) that checkpoints to ``checkpoint``. With a file format
    the records carry the write time and no partition or offset.
    """
    recs = to_records(events, topic, class_name, service, application, source_uuid)
    opts = dict(options or {})
    if fmt != "kafka":
        recs = recs.select("topic", F.lit(None).cast("int").alias("partition"),
                           F.lit(None).cast("bigint").alias("offset"), "key", "value",
                           F.current_timestamp().alias("timestamp"))
    if events.isStreaming:
        writer = recs.writeStream.format(fmt).options(**opts).option("checkpointLocation", checkpoint)
        if path is not None:
            writer = writer.option("path", path)
        return writer.trigger(availableNow=True).start()
    writer = recs.write.format(fmt).mode("append").options(**opts)
    if fmt == "kafka":
        writer.save()
    else:
        writer.save(path)
    return None
