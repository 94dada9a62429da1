"""Watching landing folders as a stream and emitting ready deliveries.

Spark's file streams skip empty files, and a delivery's ready marker is one. So the
folders are listed by :func:`record_arrivals`, which appends each new file to a log, and
the log is what streams read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from secmaster.functions.names import day_of_name, is_archive, is_marker, table_of_name
from secmaster.session import path_exists, reliable_checkpoint
from secmaster.sources.files import LISTING, list_landing

_OUTPUT = "folder string, table_name string, run_date date, archive string, emitted_at bigint"
_DELIVERY = ["folder", "table_name", "run_date"]


def ready_deliveries_stream(listing: DataFrame) -> DataFrame:
    """Deliveries (per folder, table and day) that have a marker and an archive, with their smallest archive name.

    A streaming aggregate for update mode: a delivery comes again whenever files are added to it.
    """
    name = F.col("name")
    named = (listing.select("folder", "name", table_of_name(name).alias("table_name"),
                            day_of_name(name).alias("run_date"))
             .filter(F.col("table_name").isNotNull() & F.col("run_date").isNotNull())
             .filter(is_marker(name) | is_archive(name)))
    tracked = named.groupBy(*_DELIVERY).agg(F.min(F.when(is_archive(name), name)).alias("archive"),
                                            F.bool_or(is_marker(name)).alias("marked"))
    return tracked.filter(F.col("marked") & F.col("archive").isNotNull()).drop("marked")


def landing_ready_stream(listing: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append each delivery to ``out_dir`` once it has become ready; state lives in ``checkpoint``.

    It is appended again only if a smaller archive name arrives later, so the last emission of a delivery is
    its final answer. What ``out_dir`` holds is left out, so neither a restart nor a repeated batch emits twice.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ready = batch.withColumn("emitted_at", F.unix_micros(F.current_timestamp()))
        if path_exists(spark, out_dir):
            emitted = spark.read.schema(_OUTPUT).parquet(out_dir).select([F.col(c).alias(f"_{c}") for c in [*_DELIVERY, "archive"]])
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*_DELIVERY, "archive"]]
            ready = ready.join(emitted, same, "left_anti")
        ready.write.mode("append").parquet(out_dir)

    writer = (ready_deliveries_stream(listing).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(emit))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_emissions(emitted: DataFrame) -> DataFrame:
    """The current answer per delivery: emissions only ever lower the archive name, so take the least."""
    return emitted.groupBy("folder", "table_name", "run_date").agg(F.min("archive").alias("archive"))


def record_arrivals(spark: SparkSession, folders: Sequence[str], log_dir: str) -> DataFrame:
    """Append the files of ``folders`` that ``log_dir`` does not hold yet, and return them.

    A file is known by its path, whatever its age, so late copies with old times are found too. A pass that is
    stopped while writing leaves out files or writes them whole; the next one adds the rest. One pass at a time.
    """
    listed = list_landing(spark, folders)
    if path_exists(spark, log_dir):
        listed = listed.join(spark.read.schema(LISTING).parquet(log_dir).select("path"), "path", "left_anti")
    new = reliable_checkpoint(listed.select("folder", "name", "path", "size", "modified"))
    if not new.isEmpty():
        new.write.mode("append").parquet(log_dir)
    return new


def watch_landing(spark: SparkSession, folders: Sequence[str], work_dir: str) -> DataFrame:
    """One pass over landing folders: record new files, emit deliveries that became ready, return all ready ones.

    Run it on a schedule with the same ``work_dir``, which keeps the log of files, the stream's progress and the
    deliveries. A restart lists no file twice, misses none and emits no delivery again.
    """
    log, ready = f"{work_dir}/files", f"{work_dir}/ready"
    record_arrivals(spark, folders, log)
    if path_exists(spark, log):
        arrivals = spark.readStream.schema(LISTING).parquet(log)
        landing_ready_stream(arrivals, ready, f"{work_dir}/checkpoint").awaitTermination()
    columns = spark.read.schema(_OUTPUT)
    return latest_emissions(columns.parquet(ready) if path_exists(spark, ready) else spark.createDataFrame([], _OUTPUT))
