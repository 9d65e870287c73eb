"""Report tables dealt over buckets by company, so that a new version stores only what changed.

A weekly run changes the rows of the companies with activity. Its version points to
new files for their buckets and to the earlier files of all others. A version
becomes readable when its one manifest row is written, with all its tables together;
earlier versions stay as they were.

Layout under the root::

    _versions/                          manifest: run, committed_at, buckets, parts
    <table>/attempt=<id>/bucket=<n>/
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.operators.presentation import STORAGE_KEYS

_VERSIONS = "run string, committed_at timestamp_ntz, buckets int, parts map<string, map<int, string>>"


class Version(NamedTuple):
    """A run's date, the number of buckets, and for every table the attempt that holds each bucket."""

    run: str
    buckets: int
    parts: dict[str, dict[int, str]]

    def bucket(self, company: str = "company") -> Column:
        return F.pmod(F.xxhash64(company), F.lit(self.buckets).cast("long")).cast("int")

    def changed_buckets(self, other: Version, table: str) -> set[int]:
        """The buckets that the two versions don't share."""
        return {bucket for bucket, _ in self.parts.get(table, {}).items() ^ other.parts.get(table, {}).items()}


class BucketedTables:
    """Tables with a ``company`` column under one root folder (any Hadoop-compatible path).

    ``buckets`` counts for the first version; later ones keep its number. A large
    company's bucket is written by several tasks.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def latest(self, *, before: str | None = None) -> Version | None:
        """The latest version, or the latest of a run dated before ``before``; None if there is none."""
        try:
            versions = self.spark.read.schema(_VERSIONS).parquet(f"{self.root}/_versions")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise
        if before is not None:
            versions = versions.filter(F.col("run") < before)
        newest = versions.orderBy(F.desc("run"), F.desc("committed_at")).select("run", "buckets", "parts").first()
        return newest and Version(*newest)

    def read(self, table: str, schema: T.StructType, version: Version, buckets: Collection[int] | None = None) -> DataFrame:
        """A table as of a version, or only some of its buckets."""
        held = version.parts.get(table, {})
        wanted = held if buckets is None else held.keys() & set(buckets)
        paths = [f"{self.root}/{table}/attempt={held[bucket]}/bucket={bucket}" for bucket in sorted(wanted)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(
        self, run: str, tables: dict[str, DataFrame], base: Version | None = None, replaced: Collection[int] = ()
    ) -> Version:
        """Store a new version: the rows of ``tables`` for the ``replaced`` buckets, and ``base`` for the others.

        Without a base the rows are the whole tables.
        """
        attempt = uuid.uuid4().hex
        version = Version(run, base.buckets if base else self.buckets, {})
        for name, rows in tables.items():
            folder = f"{self.root}/{name}/attempt={attempt}"
            dealt = rows.withColumn("bucket", version.bucket())
            (
                dealt.hint("rebalance", "bucket")
                .sortWithinPartitions("bucket", *STORAGE_KEYS.get(name, ()))
                .write.partitionBy("bucket")
                .parquet(folder)
            )
            stored = self.spark.read.schema(dealt.schema).parquet(folder).select("bucket").distinct().collect()
            kept = base.parts.get(name, {}) if base else {}
            version.parts[name] = {bucket: held for bucket, held in kept.items() if bucket not in replaced}
            version.parts[name] |= {row.bucket: attempt for row in stored}
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(run, now, version.buckets, version.parts)], _VERSIONS)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        return version
