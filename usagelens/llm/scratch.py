"""Helpers that the operators share: stored intermediate tables, bounded samples, row filters."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a new folder, not yet made, under ``spark.checkpoint.dir``.

    A session that names no such folder uses its warehouse, which is shared as well.
    """
    base = (
        spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.checkpoint.dir", None)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    )
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet and read back, so that later steps neither
    compute it again nor depend on the executors that did."""
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled_keys(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` keys, the same ones in every run. Null keys are never chosen."""
    return rows.select(key).filter(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(most)


def _filtered(decide: Callable, model: Broadcast, text: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [decide(model.value, value) for value in batch.column(text).to_pylist()]
        yield batch.filter(pa.array(keep, pa.bool_()))


def keep_rows(docs: DataFrame, decide: Callable, model: object, text: str) -> DataFrame:
    """The rows, with all their columns, for which ``decide(model, text)`` is true."""
    return docs.mapInArrow(partial(_filtered, decide, docs.sparkSession.sparkContext.broadcast(model), text), docs.schema)
