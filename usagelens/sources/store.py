"""Versioned storage for report tables.

The weekly jobs read a table and then replace it; Spark is lazy, so writing
over a path that is still being read would destroy the input. Instead every
run writes its tables into a fresh attempt folder and then commits by
appending one row to the job's manifest. Readers take the latest committed
run, so:

* a run's tables become visible together, at the commit;
* a run that stops half way leaves nothing visible, and the prior history
  stays readable until all of the new run's writes finish;
* a rerun for the same date reads the state before that date and commits a
  new attempt, so weeks never advance twice.

Append-style daily tables are partitioned by report date. A retry or rerun
replaces what the date held, also when it has no rows, instead of doubling it, and a
failed one leaves the old rows readable.

Versions pile up until :meth:`ReportStore.expire` retires the old ones.

Layout under the store root::

    versions/<job>/_runs/                      manifest: run, attempt, committed_at
    versions/<job>/_expired/                   the same, for versions that are no longer read
    versions/<job>/run=<date>/<attempt>/<table>/
    dated/<table>/_dates/                      manifest: report_date, attempt, committed_at
    dated/<table>/attempt=<id>/report_date=<date>/
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date of the version that holds tables inherited from before the first run.
SEED_RUN = "0001-01-01"

_MANIFEST = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)

_DATES = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Only a local session without one gets a private folder of its own.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="usagelens-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def store_root(spark: SparkSession, label: str = "reports") -> str:
    """A new, empty store location inside the shared checkpoint folder."""
    return f"{shared_folder(spark)}/usagelens-{label}-{uuid.uuid4().hex[:12]}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class ReportStore:
    """Report tables under one root folder (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # ---- versioned tables -------------------------------------------------

    def _manifest(self, job: str) -> str:
        return f"{self.root}/versions/{job}/_runs"

    def _expired(self, job: str) -> str:
        return f"{self.root}/versions/{job}/_expired"

    def _attempt_path(self, job: str, run: str, attempt: str) -> str:
        return f"{self.root}/versions/{job}/run={run}/{attempt}"

    def _table_path(self, job: str, run: str, attempt: str, table: str) -> str:
        return f"{self._attempt_path(job, run, attempt)}/{table}"

    def _committed(self, job: str) -> DataFrame | None:
        """The manifest rows of all versions that can be read, or None before the first commit."""
        manifest = self._read_parquet(self._manifest(job), _MANIFEST)
        expired = self._read_parquet(self._expired(job), _MANIFEST) if manifest is not None else None
        return manifest if expired is None else manifest.join(expired, ["run", "attempt"], "left_anti")

    def _read_parquet(self, path: str, schema: T.StructType | None = None) -> DataFrame | None:
        """A stored table, or None if there is none. A schema also fixes the types of values in folder names."""
        try:
            return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def latest_run(self, job: str, *, before: str | None = None, on_or_before: str | None = None):
        """``(run, attempt)`` of the latest committed version in range, or None.

        Fails if there was one that has been retired, so that no run starts from nothing in its place.
        """

        def in_range(manifest: DataFrame) -> DataFrame:
            if before is not None:
                manifest = manifest.filter(F.col("run") < before)
            if on_or_before is not None:
                manifest = manifest.filter(F.col("run") <= on_or_before)
            return manifest

        manifest = self._committed(job)
        if manifest is None:
            return None
        newest = in_range(manifest).agg(F.max_by(F.struct("run", "attempt"), F.struct("run", "committed_at")).alias("v")).first()["v"]
        if newest is not None:
            return newest["run"], newest["attempt"]
        expired = self._read_parquet(self._expired(job), _MANIFEST)
        if expired is not None and not in_range(expired).isEmpty():
            raise LookupError(f"the versions of {job} before {before or on_or_before} were retired")
        return None

    def runs(self, job: str) -> DataFrame:
        """Committed runs of a job, latest attempt per date."""
        manifest = self._committed(job)
        if manifest is None:
            return self.spark.createDataFrame([], _MANIFEST)
        return manifest.groupBy("run").agg(
            F.max_by("attempt", "committed_at").alias("attempt"), F.max("committed_at").alias("committed_at")
        )

    def empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def read_version(self, job: str, table: str, version, schema: T.StructType) -> DataFrame:
        run, attempt = version
        df = self._read_parquet(self._table_path(job, run, attempt, table), schema)
        return self.empty(schema) if df is None else df.select(*schema.fieldNames())

    def version_path(self, job: str, table: str, version) -> str:
        """Where a table of a version is stored, for readers that need its folder."""
        return self._table_path(job, *version, table)

    def read_as_of(
        self,
        job: str,
        table: str,
        schema: T.StructType,
        *,
        before: str | None = None,
        on_or_before: str | None = None,
    ) -> DataFrame:
        """A table as the latest complete version in range left it; empty before the first."""
        version = self.latest_run(job, before=before, on_or_before=on_or_before)
        if version is None:
            return self.empty(schema)
        return self.read_version(job, table, version, schema)

    def write_run(
        self,
        job: str,
        run: str,
        tables: dict[str, DataFrame],
        *,
        partition_by: dict[str, str] | None = None,
        commit: bool = True,
    ) -> tuple[str, str]:
        """Write all tables of one run, then commit them together."""
        from usagelens.operators.presentation import cluster_for_storage

        attempt = f"attempt={uuid.uuid4().hex}"
        self._written.add(self._attempt_path(job, run, attempt))
        for name, df in tables.items():
            writer = cluster_for_storage(name, df).write.mode("overwrite")
            column = (partition_by or {}).get(name)
            if column:
                writer = writer.partitionBy(column)
            writer.parquet(self._table_path(job, run, attempt, name))
        if commit:
            self.commit(job, run, attempt)
        return run, attempt

    def commit(self, job: str, run: str, attempt: str) -> None:
        self._note(self._manifest(job), [(run, attempt)])

    def _note(self, path: str, versions: list[tuple[str, str]]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = self.spark.createDataFrame([(*version, now) for version in versions], _MANIFEST)
        entries.coalesce(1).write.mode("append").parquet(path)

    def seed(self, job: str, tables: dict[str, DataFrame], **kwargs) -> tuple[str, str]:
        """Store inherited tables as the version dated before every run."""
        return self.write_run(job, SEED_RUN, tables, **kwargs)

    def _found(self, pattern: str) -> list[str]:
        """The folders that match a pattern, finished or not, as parts of their paths."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        found = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
        return [f.getPath().toUri().getPath() for f in found]

    def _removed(self, paths: list[str]) -> list[str]:
        """Delete those folders that this object has written; returns the others."""
        for path in self._written.intersection(paths):
            delete_folder(self.spark, path)
        return [path for path in paths if path not in self._written]

    def stored_versions(self, job: str) -> set[tuple[str, str]]:
        """``(run, attempt)`` of every version that takes up storage, finished or not."""
        found = (path.split("/")[-2:] for path in self._found(self._attempt_path(job, "*", "attempt=*")))
        return {(run.removeprefix("run="), attempt) for run, attempt in found}

    def version_rows(self, job: str, table: str) -> dict[tuple[str, str], int]:
        """How many rows of a table each complete version holds."""
        committed = self._committed(job)
        versions = {(row.run, row.attempt): 0 for row in committed.collect()} if committed is not None else {}
        if versions:
            place = F.regexp_extract("_metadata.file_path", r"/run=([^/]*/attempt=[^/]*)/[^/]*/[^/]*$", 1)
            rows = self.spark.read.parquet(*[self._table_path(job, *version, table) for version in versions])
            for version, count in rows.groupBy(place).count().collect():
                versions[tuple(version.split("/"))] = count
        return versions

    def expire(self, job: str, keep: int = 1) -> list[str]:
        """Retire all versions of a job but the newest ``keep`` complete ones.

        Retired versions are struck from the manifest first, so no new reader picks one
        whose files are going. A reader that has already opened one may fail: keep as many
        versions as runs can pass during the longest read, and two or more if the newest
        date may have to run again. Of a date that ran several times, only the last complete
        attempt counts.

        Deletes only what this object has written. Returns the folders of other retired or
        unfinished versions, for whoever owns the storage to remove; one of them may belong
        to a run that is still writing.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        committed = self._committed(job)
        if committed is None:
            return []
        newest = {(row.run, row.attempt) for row in self.runs(job).orderBy(F.desc("run")).limit(keep).collect()}
        old = {(row.run, row.attempt) for row in committed.collect()} - newest
        if old:
            self._note(self._expired(job), sorted(old))
        return self._removed([self._attempt_path(job, *version) for version in sorted(self.stored_versions(job) - newest)])

    # ---- dated append tables ---------------------------------------------

    def _dated_path(self, table: str) -> str:
        return f"{self.root}/dated/{table}"

    def write_dates(self, table: str, df: DataFrame, dates: list[str]) -> None:
        """Store rows under their ``report_date`` (a date), in the place of all that ``dates`` held.

        The rows go to a new attempt folder, and one manifest file then switches all
        dates over to it. Until then, and after a failed write, readers get the old rows.
        """
        from usagelens.operators.presentation import STORAGE_KEYS

        attempt = uuid.uuid4().hex
        self._written.add(f"{self._dated_path(table)}/attempt={attempt}")
        (
            df.hint("rebalance", "report_date")
            .sortWithinPartitions("report_date", *STORAGE_KEYS.get(table, ()))
            .write.partitionBy("report_date")
            .parquet(f"{self._dated_path(table)}/attempt={attempt}")
        )
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entries = self.spark.createDataFrame([(dt.date.fromisoformat(date), attempt, now) for date in dates], _DATES)
        entries.coalesce(1).write.mode("append").parquet(f"{self._dated_path(table)}/_dates")

    def write_dated(self, table: str, df: DataFrame, report_date: str) -> None:
        """Store a day's rows under ``report_date``; a rewrite of that date replaces it."""
        self.write_dates(table, df.withColumn("report_date", F.lit(report_date).cast("date")), [report_date])

    def _current_dates(self, table: str) -> DataFrame | None:
        """Each date with the attempt that holds its rows, or None if nothing was stored yet."""
        dates = self._read_parquet(f"{self._dated_path(table)}/_dates", _DATES)
        return dates if dates is None else dates.groupBy("report_date").agg(F.max_by("attempt", "committed_at").alias("attempt"))

    def rewrite_dated(self, table: str, schema: T.StructType, change: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Store all dates of a table again after a change, and remove what held them before.

        As in :meth:`expire`, folders that this object hasn't written are returned instead.
        """
        current = self._current_dates(table)
        if current is None:
            return []
        dates = [row.report_date.isoformat() for row in current.collect()]
        before = sorted(path.split("/")[-1] for path in self._found(f"{self._dated_path(table)}/attempt=*"))
        self.write_dates(table, change(self.read_dated(table, schema)), dates)
        return self._removed([f"{self._dated_path(table)}/{attempt}" for attempt in before])

    def read_dated(self, table: str, schema: T.StructType, report_date: str | None = None) -> DataFrame:
        """A dated table with its ``report_date`` column; one date only if given."""
        day = T.StructField("report_date", T.DateType())
        current = self._current_dates(table)
        if current is None:
            return self.empty(T.StructType([day, *schema.fields]))
        stored = T.StructType([*schema.fields, T.StructField("attempt", T.StringType()), day])
        df = self._read_parquet(self._dated_path(table), stored)
        if report_date is not None:
            df = df.filter(F.col("report_date") == F.lit(report_date).cast("date"))
        return df.join(current, ["report_date", "attempt"], "left_semi").select("report_date", *schema.fieldNames())
