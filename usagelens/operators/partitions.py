"""Partitions that grow in number with the data, not in size."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: So many rows of the raw log take about 350 MB when one task puts them in order.
ROWS_PER_PARTITION = 1_000_000


def deal_out(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` for a step that needs equal ``keys`` in one task, of which there are about ``count``.

    Spark merges small partitions behind a shuffle, but can't divide those of a window. If the
    session's number of shuffle partitions is too low for the data, more are made here.
    """
    needed = -(-count // ROWS_PER_PARTITION)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(needed, *keys) if needed > usual else rows
