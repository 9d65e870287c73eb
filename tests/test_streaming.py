"""Streaming jobs: final state equals the batch result; restarts emit nothing twice."""

from __future__ import annotations

import datetime as dt

from fixtures import SETTINGS, raw_table
from pyspark.sql import functions as F

from usagelens import streaming as S


def deliveries(spark, rows):
    """Raw deliveries with explicit message ids and receipt times (invented)."""
    full = [
        (m, u, "dev000000001", t, r, e, None, "lib 1.0", None)
        for m, u, t, r, e in rows
    ]
    df = spark.createDataFrame(
        full,
        "message_id string, userId string, anonymousId string, originalTimestamp timestamp_ntz, "
        "receivedAt timestamp_ntz, event string, properties_value string, context_library string, "
        "context_locale string",
    )
    return df.select(*[df[c].cast("timestamp").alias(c) if c in ("originalTimestamp", "receivedAt") else df[c] for c in df.columns])


T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_dedupe_keeps_first_delivery_and_survives_restart(spark, tmp_path):
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = [
        ("m1", "ann@acme.example", at(0), at(5), "Signin"),
        ("m1", "ann@acme.example", at(0), at(1), "Signin"),  # earlier copy stored later in the file
        ("m2", "bob@acme.example", at(2), at(3), "Report"),
        ("m3", None, None, at(4), "Help"),  # no event time: still passed on
    ]
    deliveries(spark, first).coalesce(1).write.parquet(f"{landing}/part1")
    S.dedupe_deliveries(S.read_activity_stream(spark, f"{landing}/*"), sink, checkpoint).awaitTermination()
    second = [("m1", "ann@acme.example", at(0), at(30), "Signin"), ("m4", "cy@cove.example", at(31), at(32), "Report")]
    deliveries(spark, second).coalesce(1).write.parquet(f"{landing}/part2")
    S.dedupe_deliveries(S.read_activity_stream(spark, f"{landing}/*"), sink, checkpoint).awaitTermination()
    out = S.read_deliveries(spark, sink)
    got = sorted((r["message_id"], r["receivedAt"]) for r in out.collect())
    assert got == [("m1", at(1)), ("m2", at(3)), ("m3", at(4)), ("m4", at(32))]


def test_streamed_counts_equal_batch_counts(spark, tmp_path):
    from usagelens.operators import cleanse as C
    from usagelens.operators import usage as U

    landing = str(tmp_path / "landing")
    raw_table(spark).coalesce(1).write.parquet(f"{landing}/part1")
    stream = S.read_activity_stream(spark, f"{landing}/*")
    S.company_event_counts(stream, SETTINGS, str(tmp_path / "counts"), str(tmp_path / "c1")).awaitTermination()
    streamed = S.latest_counts(spark, str(tmp_path / "counts"), ["company", "event_name"])
    batch_raw = spark.read.parquet(f"{landing}/part1").select(
        "userId", F.col("originalTimestamp").cast("timestamp_ntz").alias("originalTimestamp"), "event", "properties_value"
    )
    batch = U.company_event_counts(C.cleanse(batch_raw, SETTINGS))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_dedupe_with_a_redelivery_horizon(spark, tmp_path):
    landing, sink, checkpoint = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    deliveries(spark, [("m1", "ann@acme.example", at(0), at(1), "Signin")]).coalesce(1).write.parquet(f"{landing}/part1")
    S.dedupe_deliveries(S.read_activity_stream(spark, f"{landing}/*"), sink, checkpoint, redelivery_horizon_hours=2).awaitTermination()
    # A copy received within the horizon is recognised; a new call passes.
    later = [("m1", "ann@acme.example", at(0), at(60), "Signin"), ("m2", "bob@acme.example", at(61), at(62), "Report")]
    deliveries(spark, later).coalesce(1).write.parquet(f"{landing}/part2")
    S.dedupe_deliveries(S.read_activity_stream(spark, f"{landing}/*"), sink, checkpoint, redelivery_horizon_hours=2).awaitTermination()
    got = sorted((r["message_id"], r["receivedAt"]) for r in S.read_deliveries(spark, sink).collect())
    assert got == [("m1", at(1)), ("m2", at(62))]
