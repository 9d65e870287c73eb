"""Collapsing redelivered tracking calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.operators.partitions import deal_out


def first_deliveries(rows: DataFrame) -> DataFrame:
    """One row per ``message_id``: the delivery received first.

    Copies received at the same instant are identical, so any of them will do. Few calls
    are delivered twice, so merging copies before the shuffle would sort every input split for
    nothing. The rows are only put in order behind it, in partitions of moderate size (they are
    counted for that), and columns that nobody reads afterwards are not shuffled.
    """
    by_receipt = Window.partitionBy("message_id").orderBy(F.col("receivedAt").asc_nulls_last())
    received_before = F.lag(F.lit(True)).over(by_receipt)
    dealt = deal_out(rows, rows.count(), "message_id")
    return dealt.withColumn("received_before", received_before).filter("received_before IS NULL").drop("received_before")
