"""Building and decoding event envelopes.

Builders turn rows into events ``(kind, event_type, message, properties)``;
decoders parse the JSON values of topic records. Both are column expressions
over whole DataFrames, so the same functions serve a batch or a streaming
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secmaster.functions.names import snapshot_time_of_path
from secmaster.functions.properties import (field_text, is_object, normalised_properties,
                                            parse_envelope, properties_variant_map, value_text)
from secmaster.functions.time import iso_utc, utc_date
from secmaster.operators.sequence import max_before

# Event schema version carried by ready and error events.
SCHEMA_VERSION = "4.0"
READY = "ready"
REPLY = "reply"
RECORD_KEY = ["topic", "partition", "offset"]

# Records per block when scanning a topic partition in offset order.
OFFSET_BLOCK = 100_000


def empty_properties() -> Column:
    """An empty map<string,string>, for events without properties."""
    return F.create_map().cast("map<string,string>")


def _event_type(properties: Column) -> Column:
    return F.try_element_at(properties, F.lit("sp-eventType"))


def control_events(df: DataFrame, message: Column | None = None,
                   properties: Column | None = None) -> DataFrame:
    """A control event per row, with a message, properties, or neither.

    The property ``sp-eventType``, when present, sets the event type;
    otherwise it is NULL.
    """
    props = properties if properties is not None else empty_properties()
    return df.withColumns({
        "kind": F.lit("control"),
        "event_type": _event_type(props),
        "message": message if message is not None else F.lit(None).cast("string"),
        "properties": props,
    })


def ready_events(df: DataFrame, payload: Column, run_ts, source_uuid: str) -> DataFrame:
    """Ready control events announcing ``payload`` with the six standard properties."""
    props = F.create_map(
        F.lit("eventSchemaVersion"), F.lit(SCHEMA_VERSION),
        F.lit("timestamp"), F.lit(iso_utc(run_ts)),
        F.lit("sp-eventSourceUUID"), F.lit(source_uuid),
        F.lit("sp-eventSeverity"), F.lit("ok"),
        F.lit("sp-eventType"), F.lit(READY),
        F.lit("sp-message"), payload)
    return control_events(df, payload, props)


def data_events(df: DataFrame, properties: Column) -> DataFrame:
    """Data events carrying ``properties``; ``sp-eventType`` sets the type when present."""
    return df.withColumns({
        "kind": F.lit("data"),
        "event_type": _event_type(properties),
        "message": F.lit(None).cast("string"),
        "properties": properties,
    })


def error_events(df: DataFrame, message: Column, cause: Column | None, run_ts,
                 source_uuid: str) -> DataFrame:
    """Error events whose text is the message, else the cause as text, else NULL."""
    text = F.coalesce(message, cause.cast("string")) if cause is not None else message
    props = F.create_map(
        F.lit("timestamp"), F.lit(iso_utc(run_ts)),
        F.lit("sp-eventType"), F.lit(REPLY),
        F.lit("sp-eventSourceUUID"), F.lit(source_uuid),
        F.lit("sp-eventSchemaVersion"), F.lit(SCHEMA_VERSION),
        F.lit("sp-message"), text)
    return df.withColumns({
        "kind": F.lit("error"),
        "event_type": F.lit(REPLY),
        "message": text,
        "properties": props,
    })


def envelope_json(topic: Column, class_name: str, service: str, application: str,
                  source_uuid: str) -> Column:
    """JSON text of an event with its source; the namespace is the topic up to its first dot."""
    source = F.struct(F.substring_index(topic, ".", 1).alias("namespace"),
                      F.lit(class_name).alias("class_name"), F.lit(service).alias("service"),
                      F.lit(application).alias("application"), F.lit(source_uuid).alias("source_uuid"))
    envelope = F.struct(F.col("kind"), F.col("event_type"), F.col("message"), F.col("properties"),
                        source.alias("source"))
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def to_records(events: DataFrame, topic: str, class_name: str, service: str, application: str,
               source_uuid: str) -> DataFrame:
    """Topic records ``(topic, key, value)``; the key is ``key``, or NULL for error events."""
    t = F.lit(topic)
    key = F.when(F.col("kind") == "error", F.lit(None).cast("string")).otherwise(F.lit("key"))
    return events.select(t.alias("topic"), key.alias("key"),
                         envelope_json(t, class_name, service, application, source_uuid).alias("value"))


def with_envelope(records: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed VARIANT) and ``valid`` (value is a JSON object).

    A key that an object repeats has its last value; the session is set to accept such objects.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = parse_envelope(F.col("value"))
    return records.withColumn("_v", v).withColumn("valid", is_object(F.col("_v")))


def decode_events(records: DataFrame) -> DataFrame:
    """Envelope fields of each record as columns; repeats kept.

    ``valid`` is false for NULL or unparsable values and for JSON that is not
    an object; the fields are then NULL. ``n_properties`` is 0 when the
    envelope has no properties object.
    """
    env = with_envelope(records)
    v, valid = F.col("_v"), F.col("valid")
    props = properties_variant_map(v)
    n_props = F.when(valid, F.when(props.isNull(), F.lit(0)).otherwise(F.size(props))).cast("int")
    return env.select(
        *RECORD_KEY, "valid",
        F.when(valid, field_text(v, "$.kind")).alias("kind"),
        F.when(valid, field_text(v, "$.event_type")).alias("event_type"),
        F.when(valid, field_text(v, "$.message")).alias("message"),
        F.when(valid, field_text(v, "$.source.source_uuid")).alias("source_uuid"),
        n_props.alias("n_properties"))


def ready_only(records: DataFrame) -> DataFrame:
    """Ready events (event_type exactly ``ready``) with normalised properties; repeats kept."""
    env = with_envelope(records)
    v = F.col("_v")
    ready = env.filter(F.col("valid") & (field_text(v, "$.event_type") == F.lit(READY)))
    props = F.coalesce(normalised_properties(v), empty_properties())
    return ready.select(*RECORD_KEY, props.alias("properties"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(RECORD_KEY)


def normalize_properties(records: DataFrame) -> DataFrame:
    """One row per distinct record and property key, with the value normalised to text."""
    env = with_envelope(distinct_records(records))
    props = normalised_properties(F.col("_v"))
    return (env.filter(F.col("valid") & props.isNotNull())
            .select(*RECORD_KEY, F.explode(props).alias("prop_key", "prop_value")))


def ready_announcements(records: DataFrame, snapshot_name: str | None = None) -> DataFrame:
    """Ready events that name a snapshot: ``(topic, partition, offset, timestamp, location, snapshot_time)``.

    The path is the ``sp-message`` property, else the message; only paths
    ending in ``<name>-<yyyyMMdd-HHmmss>.parquet`` count (``name`` fixed by
    ``snapshot_name`` when given).
    """
    env = with_envelope(records)
    v = F.col("_v")
    ready = env.filter(F.col("valid") & (field_text(v, "$.event_type") == F.lit(READY)))
    named = value_text(F.try_element_at(properties_variant_map(v), F.lit("sp-message")))
    path = F.coalesce(named, field_text(v, "$.message"))
    out = ready.select(*RECORD_KEY, "timestamp", path.alias("location"))
    out = out.withColumn("snapshot_time", snapshot_time_of_path(F.col("location")))
    out = out.filter(F.col("snapshot_time").isNotNull())
    if snapshot_name is not None:
        out = out.filter(F.regexp_like(F.col("location"),
                                       F.lit(rf"(^|/){snapshot_name}-[0-9]{{8}}-[0-9]{{6}}\.parquet$")))
    return out


def latest_ready_snapshot(records: DataFrame, snapshot_name: str | None = None) -> DataFrame:
    """The announced snapshot that should be live: greatest snapshot time, then greatest path.

    ``announcements`` counts the distinct ready records naming it.
    """
    ann = distinct_records(ready_announcements(records, snapshot_name))
    per_path = ann.groupBy("location").agg(F.max("snapshot_time").alias("snapshot_time"),
                                           F.count(F.lit(1)).alias("announcements"))
    return per_path.orderBy(F.desc("snapshot_time"), F.desc("location")).limit(1)


def refresh_switches(records: DataFrame, snapshot_name: str | None = None) -> DataFrame:
    """Table switches when ready events are applied in record order, never moving backwards.

    Distinct records are applied in order of timestamp, partition, offset
    (topic last); a record switches the table when its snapshot time is
    later than every earlier record's.
    """
    return refresh_switches_from(distinct_records(ready_announcements(records, snapshot_name)))


def refresh_switches_from(ann: DataFrame) -> DataFrame:
    """Switches among distinct announcements ``(…, timestamp, location, snapshot_time)``, in record order."""
    ordered = max_before(ann, "snapshot_time", [], utc_date(F.col("timestamp")),
                         ["timestamp", "partition", "offset", "topic"], out="_current")
    switched = ordered.filter(F.col("_current").isNull() | (F.col("snapshot_time") > F.col("_current")))
    return switched.select(*RECORD_KEY, "location", "snapshot_time")


def bad_event_records(records: DataFrame) -> DataFrame:
    """Distinct records whose value is NULL (``null_value``) or not a JSON object (``unparsable``)."""
    env = with_envelope(distinct_records(records))
    reason = F.when(F.col("value").isNull(), "null_value").otherwise("unparsable")
    return env.filter(~F.col("valid")).select(*RECORD_KEY, reason.alias("reason"))


def topic_redeliveries(records: DataFrame) -> DataFrame:
    """Positions (topic, partition, offset) that occur in more than one record."""
    return (records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1))


def late_event_records(records: DataFrame, block_size: int = OFFSET_BLOCK) -> DataFrame:
    """Records whose time is earlier than that of some smaller offset in the same topic partition.

    ``lag_seconds`` is the greatest earlier-offset time minus the record's
    time, in whole seconds rounded down.
    """
    d = distinct_records(records.select(*RECORD_KEY, "timestamp"))
    block = F.floor(F.col("offset") / F.lit(block_size))
    ordered = max_before(d, "timestamp", ["topic", "partition"], block, ["offset"], out="_earlier")
    lag = F.floor((F.unix_micros("_earlier") - F.unix_micros("timestamp")) / F.lit(1_000_000))
    return (ordered.filter(F.col("_earlier") > F.col("timestamp"))
            .select(*RECORD_KEY, "timestamp", lag.cast("bigint").alias("lag_seconds")))
