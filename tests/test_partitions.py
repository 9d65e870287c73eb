"""Large logs are dealt out to more tasks, not to larger ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from usagelens.operators import partitions
from usagelens.operators.deliveries import first_deliveries


def test_redeliveries_are_found_in_partitions_that_do_not_grow_with_the_log(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 20)
    start = dt.datetime(2024, 1, 1)
    # Made-up calls, every fifth delivered again an hour later.
    rows = [(f"m{i}", start + dt.timedelta(hours=again)) for i in range(1000) for again in range(2 if i % 5 == 0 else 1)]
    calls = first_deliveries(spark.createDataFrame(rows, "message_id string, receivedAt timestamp_ntz"))
    found = calls.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.message_id, r.receivedAt) for r in found) == sorted((f"m{i}", start) for i in range(1000))
    in_task = [r.task for r in found]
    assert max(map(in_task.count, set(in_task))) < 60


def test_few_rows_keep_the_usual_partitions(spark):
    rows = spark.range(100)
    assert partitions.deal_out(rows, 100, "id") is rows
