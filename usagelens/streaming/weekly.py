"""The trailing week of activity, kept as the state of a stream.

The week ends at the newest event received so far, whoever sent it, so its start moves
with the stream. Each micro-batch merges its rows with the state that the previous one
left and drops what the week has moved past; the state never outgrows one week.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from usagelens.operators import cleanse as C
from usagelens.operators import weeks as W
from usagelens.schemas import METRICS
from usagelens.settings import ReportSettings
from usagelens.sources.store import delete_folder
from usagelens.streaming.activity import _start

_MOMENTS = "company string, username string, timestamp timestamp_ntz, " + ", ".join(f"{m} long" for m in METRICS)


def _trailing(moments: DataFrame, days: int) -> tuple[DataFrame, dt.datetime | None]:
    """The rows of the trailing week, and its end."""
    newest = moments.agg(F.max("timestamp")).first()[0]
    if newest is None:
        return moments, None
    start = C.trailing_start(newest, days).isoformat(sep=" ")
    return moments.filter(F.col("timestamp") >= F.lit(start).cast("timestamp_ntz")), newest


def keep_trailing_week(
    stream: DataFrame,
    settings: ReportSettings,
    state: str,
    checkpoint: str,
    report: Callable[[SparkSession, DataFrame, dt.datetime], None],
    trigger=None,
) -> StreamingQuery:
    """Call ``report(session, user_days, newest)`` after every batch, with the trailing week as it then stands.

    ``state`` is a folder with one state per batch id. A batch replayed after a restart
    starts from the same earlier state and overwrites its own, so no row counts twice. States
    that no replay can need are deleted, if this call wrote them. ``report`` may see the
    same week again after a restart and must replace what it made of it.
    """
    written: set[int] = set()

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The newest event may be anonymous or a test: one row without a company stands for it.
        newest = batch.agg(F.max("originalTimestamp").alias("timestamp")).filter("timestamp IS NOT NULL")
        rows = W.user_moments(C.with_company(C.cleanse(batch, settings)), settings).unionByName(newest, allowMissingColumns=True)
        if batch_id > 0:
            earlier = spark.read.schema(_MOMENTS).parquet(f"{state}/batch_id={batch_id - 1}")
            rows = rows.unionByName(_trailing(earlier, settings.trailing_days)[0])
        merged = rows.groupBy("company", "username", "timestamp").agg(*[F.sum(m).alias(m) for m in METRICS])
        merged.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")
        written.add(batch_id)
        week, end = _trailing(spark.read.schema(_MOMENTS).parquet(f"{state}/batch_id={batch_id}"), settings.trailing_days)
        if end is not None:
            report(spark, W.days_of_moments(C.with_company(week)), end)
        if batch_id - 2 in written:
            delete_folder(spark, f"{state}/batch_id={batch_id - 2}")

    writer = stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return _start(writer, None, trigger)
