"""Counts how often the rows of a frame are worked out."""

from __future__ import annotations

from pyspark.sql import functions as F


def counted(rows, column: str):
    """``rows``, and an accumulator that grows by one each time a row's ``column`` is read."""
    reads = rows.sparkSession.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    return rows.withColumn(column, F.udf(read, rows.schema[column].dataType)(column)), reads
