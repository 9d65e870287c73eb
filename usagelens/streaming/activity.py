"""Structured Streaming versions of the activity jobs.

The collector lands tracking calls as Parquet files; these queries read them
as a stream (files in arrival order) and keep results current with
checkpointed state, so a restarted query continues where it stopped:

* :func:`dedupe_deliveries` passes each tracking call on once, its earliest
  delivery, and never twice across restarts;
* :func:`company_event_counts` and :func:`daily_top_events` keep per-key counts
  current in update mode; every micro-batch's changed counts are written under
  its batch id, so a replayed batch overwrites itself, and the current value
  of a key is the one of its latest batch (:func:`latest_counts`);
* :func:`event_catalog` appends each event name not yet catalogued, once.

Cleansing is the same DataFrame code as in the batch reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from usagelens import schemas
from usagelens.functions import utc_wall_clock
from usagelens.operators import cleanse as C
from usagelens.operators.deliveries import first_deliveries
from usagelens.settings import ReportSettings


_SINK_SCHEMA = T.StructType([*schemas.ACTIVITY_RAW_CLEAN.fields, T.StructField("batch_id", T.LongType())])


def read_activity_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed activity files as a stream, with the declared raw schema.

    Adds ``event_time`` and ``received_time`` (the zoned instants, for
    watermarks and day windows) and turns ``originalTimestamp`` and
    ``receivedAt`` into UTC wall clock.
    """
    reader = spark.readStream.schema(schemas.ACTIVITY_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return stream.select(
        *[
            utc_wall_clock(F.col(f.name), zone).alias(f.name) if f.name in ("originalTimestamp", "receivedAt")
            else F.col(f.name)
            for f in schemas.ACTIVITY_RAW.fields
        ],
        F.col("originalTimestamp").alias("event_time"),
        F.col("receivedAt").alias("received_time"),
    )


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def _pass_on_first_deliveries(sink: str, horizon_hours: float | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        firsts = first_deliveries(batch)
        if batch_id > 0:
            earlier = spark.read.schema(_SINK_SCHEMA).parquet(sink).filter(F.col("batch_id") < batch_id)
            if horizon_hours is not None:
                oldest = batch.agg(F.min("receivedAt")).first()[0]
                if oldest is not None:
                    since = oldest - dt.timedelta(hours=horizon_hours)
                    earlier = earlier.filter(F.col("receivedAt") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"))
            firsts = firsts.join(earlier.select("message_id"), "message_id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return write


def dedupe_deliveries(
    stream: DataFrame, sink: str, checkpoint: str, redelivery_horizon_hours: float | None = None, trigger=None
) -> StreamingQuery:
    """Pass each ``message_id`` on once, its earliest delivery, into ``sink``.

    Each micro-batch keeps the first-received copy of every call in it (exact,
    whatever order rows meet in), drops calls that earlier batches already
    passed on, and writes under its batch id, so a batch replayed after a
    restart overwrites itself and no call is emitted twice. Without a horizon
    every earlier call is checked, which is exact; with one, only calls received
    within that many hours before the batch are (Parquet statistics prune the
    rest), which is exact when redeliveries never come later than that.
    """
    rows = stream.drop("event_time", "received_time")
    writer = (
        rows.writeStream.foreachBatch(_pass_on_first_deliveries(sink, redelivery_horizon_hours))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, None, trigger)


def read_deliveries(spark: SparkSession, sink: str) -> DataFrame:
    """The calls a dedupe stream has passed on so far."""
    return spark.read.schema(_SINK_SCHEMA).parquet(sink).drop("batch_id")


def company_event_counts(
    stream: DataFrame, settings: ReportSettings, sink: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Per company and event, the count so far; changed counts are written every batch."""
    rows = C.with_company(C.cleanse(stream, settings))
    counts = rows.groupBy("company", F.col("events").alias("event_name")).agg(F.count(F.lit(1)).alias("total"))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, None, trigger)


def daily_top_events(
    stream: DataFrame,
    settings: ReportSettings,
    sink: str,
    checkpoint: str,
    lateness: str = "21 days",
    trigger=None,
) -> StreamingQuery:
    """Per UTC day, company and event, the count so far; late rows update their own day.

    State is kept until the watermark passes it by ``lateness``. The watermark follows
    the earlier of event and receipt, so that a device whose clock is ahead can't close days
    that are still filling. Such a call is counted apart, under ``counted_on``; the reader adds it up.
    """
    dated = stream.withColumn("happened", F.least("event_time", "received_time"))
    rows = C.with_company(C.cleanse(dated, settings, keep=("happened",)))
    counts = (
        rows.withWatermark("happened", lateness)
        .groupBy(F.window("happened", "1 day").alias("w"), "day", "company", F.col("events").alias("event_name"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
    out = counts.select("day", "company", "event_name", F.col("w.start").alias("counted_on"), "total")
    writer = out.writeStream.outputMode("update").foreachBatch(_batch_writer(sink)).option("checkpointLocation", checkpoint)
    return _start(writer, None, trigger)


def event_catalog(
    stream: DataFrame, settings: ReportSettings, stored: DataFrame, sink: str, checkpoint: str, trigger=None
) -> StreamingQuery:
    """Append every event name that is not yet catalogued, once."""
    names = C.cleanse(stream, settings).select(F.col("events").alias("event_name")).dropDuplicates(["event_name"])
    new = names.join(stored.select("event_name"), "event_name", "left_anti")
    writer = new.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(writer, sink, trigger)


def _start(writer, sink: str | None, trigger) -> StreamingQuery:
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(**trigger)
    return writer.start(sink) if sink is not None else writer.start()


def latest_counts(spark: SparkSession, sink: str, keys: list[str], parts: tuple[str, ...] = ()) -> DataFrame:
    """Current count per key from the per-batch outputs: the value of the latest batch.

    ``parts`` are further keys by which the stream counted; their counts are added up.
    """
    updates = spark.read.parquet(sink)
    latest = updates.groupBy(*keys, *parts).agg(F.max_by("total", "batch_id").alias("total"))
    return latest.groupBy(*keys).agg(F.sum("total").cast("long").alias("total"))
