"""Shared inputs of the report queries.

A :class:`ReportContext` knows where the stored tables are, loads and
validates the settings before touching activity, and builds each report frame
lazily from the others. Scalar facts that bound a scan (the newest event, the
latest cleansed day) are computed once and used as literals, so the Parquet
reader only returns the rows of the time range a report needs.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens import schemas
from usagelens.operators import cleanse as C
from usagelens.operators import companies as CO
from usagelens.operators import engagement as E
from usagelens.operators import history as H
from usagelens.operators import usage as U
from usagelens.operators import weeks as W
from usagelens.settings import ReportSettings, load_settings
from usagelens.sources.store import delete_folder, store_root
from usagelens.sources.tables import Tables, newest_event_time


class ReportContext:
    """Inputs and shared intermediate frames of one report run.

    ``end`` (UTC wall clock, exclusive) limits the activity to what had happened
    by then, for replays; the ``*_history`` arguments replace the stored tables
    with the state a previous run left. ``window_end`` (the newest event before
    ``end``) and ``settings`` may be passed in when already known, and
    ``newest_hint`` bounds the search for the newest event. ``activity`` is the path of
    an activity log to read in place of the raw one. With ``cache`` the
    frames several outputs share are stored until :meth:`release`.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        *,
        end: dt.datetime | None = None,
        settings: ReportSettings | None = None,
        user_history: DataFrame | None = None,
        tier_history: DataFrame | None = None,
        champion_history: DataFrame | None = None,
        catalog: DataFrame | None = None,
        window_end: dt.datetime | None = None,
        newest_hint: dt.datetime | None = None,
        activity: str | None = None,
        cache: bool = False,
    ):
        self.spark = spark
        self.cache = cache
        self._kept: list[str] = []
        self._newest_hint = newest_hint
        # Values known up front fill the cached properties that would compute them.
        if window_end is not None:
            self.__dict__["window_end"] = window_end
        self.tables = Tables(spark, tables_dir, activity)
        self.end = end
        if settings is not None:
            self.__dict__["settings"] = settings
        self._user_history = user_history
        self._tier_history = tier_history
        self._champion_history = champion_history
        self._catalog = catalog

    def keep(self, df: DataFrame) -> DataFrame:
        """Store a frame that several outputs reuse until :meth:`release`, when this run caches.

        It goes to a folder of its own, not to memory: a frame in memory keeps the partitions of the
        shuffle that made it, and every later step that joins it would have to run in as many, however small.
        """
        if not self.cache:
            return df
        folder = store_root(self.spark, "shared")
        self._kept.append(folder)
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def release(self) -> None:
        """Delete every frame that this context has stored for its own use."""
        for folder in self._kept:
            delete_folder(self.spark, folder)
        self._kept.clear()

    # ---- configuration and stored tables ----------------------------------

    @cached_property
    def settings(self) -> ReportSettings:
        return load_settings(self.tables.report_settings())

    @property
    def user_history(self) -> DataFrame:
        return self._user_history if self._user_history is not None else self.tables.user_week_history()

    @property
    def tier_history(self) -> DataFrame:
        return self._tier_history if self._tier_history is not None else self.tables.tier_week_history()

    @property
    def champion_history(self) -> DataFrame:
        if self._champion_history is not None:
            return self._champion_history
        return self.tables.champion_week_history()

    @property
    def stored_catalog(self) -> DataFrame:
        return self._catalog if self._catalog is not None else self.tables.module_catalog()

    def override_rules(self) -> DataFrame:
        return self.tables.override_rules()

    def champion_routes(self) -> DataFrame:
        return self.tables.champion_routes()

    # ---- activity ---------------------------------------------------------

    def activity(self, start: dt.datetime | None = None, end: dt.datetime | None = None, extra=()) -> DataFrame:
        if self.end is not None:
            end = self.end if end is None else min(end, self.end)
        return self.tables.activity(start=start, end=end, extra=extra)

    def cleansed(self, start: dt.datetime | None = None, end: dt.datetime | None = None, keep=()) -> DataFrame:
        self.settings  # validate configuration before reading activity
        return C.cleanse(self.activity(start, end, extra=keep), self.settings, keep=keep)

    @cached_property
    def event_counts(self) -> DataFrame:
        """Rows per (company, event) over all history, null company included, with the last day.

        One hash aggregate over the whole log; its result (companies x events)
        feeds the catalogue, the whole-log counts and the latest day. A job that
        writes several of those (``cache=True``) stores it meanwhile.
        """
        rows = self.cleansed()
        counts = rows.groupBy("company", "events").agg(F.count(F.lit(1)).alias("total"), U.last_day())
        return self.keep(counts)

    @cached_property
    def company_event_counts(self) -> DataFrame:
        counts = self.event_counts.filter(F.col("company").isNotNull())
        return counts.select("company", F.col("events").alias("event_name"), "total")

    @cached_property
    def latest_day(self) -> str | None:
        """The newest day with a cleansed row.

        Looks at the newest day of the raw log first, and goes back only while
        cleansing leaves nothing of a day. Counts that are at hand say it at once.
        """
        if "event_counts" in self.__dict__:
            return self.event_counts.agg(F.max("last_day")).first()[0]
        newest = self.window_end
        while newest is not None:
            start, end = C.day_bounds(newest.date().isoformat())
            if not self.cleansed(start, end).isEmpty():
                return newest.date().isoformat()
            newest = newest_event_time(self.spark, self.tables.activity_path, start)
        return None

    @cached_property
    def latest_rows(self) -> DataFrame:
        """Cleansed rows of the latest day, null property shown as the default text."""
        day = self.latest_day
        if day is None:
            return C.show_missing_properties(self.cleansed().filter(F.lit(False)), self.settings)
        start, end = C.day_bounds(day)
        rows = self.cleansed(start, end).filter(F.col("day") == F.lit(day))
        return C.show_missing_properties(rows, self.settings)

    def use_history(
        self,
        *,
        user: DataFrame | None = None,
        tier: DataFrame | None = None,
        champion: DataFrame | None = None,
    ) -> None:
        """Continue from these stored tables (set before any report frame is built)."""
        if user is not None:
            self._user_history = user
        if tier is not None:
            self._tier_history = tier
        if champion is not None:
            self._champion_history = champion

    def use_event_counts(self, counts: DataFrame) -> None:
        """Take the whole log's counts from here (columns as in ``event_counts``) in place of counting it."""
        self.__dict__["event_counts"] = self.keep(counts)

    def use_user_weeks(self, user_weeks: DataFrame) -> None:
        """Report on these user-weeks of the trailing window in place of those of the log."""
        self.__dict__["batch_user_weeks"] = self.keep(user_weeks)

    def use_catalog(self, stored: DataFrame) -> None:
        """Extend this stored catalogue instead of the table's (before ``catalog`` is used)."""
        self._catalog = stored
        self.__dict__.pop("catalog", None)

    @cached_property
    def catalog(self) -> DataFrame:
        return U.update_event_catalog(self.event_counts, self.stored_catalog)

    # ---- the trailing week --------------------------------------------------

    @cached_property
    def window_end(self) -> dt.datetime | None:
        """Newest event time of the raw log (before ``end``), before any cleansing."""
        return newest_event_time(self.spark, self.tables.activity_path, self.end, self._newest_hint)

    @cached_property
    def run_date(self) -> str | None:
        return None if self.window_end is None else self.window_end.date().isoformat()

    def trailing_rows(self, keep=()) -> DataFrame:
        if self.window_end is None:
            return C.with_company(self.cleansed(keep=keep).filter(F.lit(False)))
        start = C.trailing_start(self.window_end, self.settings.trailing_days)
        return C.with_company(self.cleansed(start=start, keep=keep))

    @cached_property
    def trailing(self) -> DataFrame:
        return self.trailing_rows()

    @cached_property
    def champions(self) -> DataFrame:
        return C.filter_champions(self.trailing)

    @cached_property
    def batch_user_weeks(self) -> DataFrame:
        """User-week rows of the trailing window, filler weeks included."""
        return self.keep(W.fill_missing_weeks(W.user_week_metrics(self.trailing, self.settings)))

    @cached_property
    def roster(self) -> DataFrame:
        return CO.merge_roster(self.user_history, self.batch_user_weeks)

    @cached_property
    def sizes(self) -> DataFrame:
        return self.keep(CO.company_sizes(self.roster, self.settings.tier_bounds))

    @cached_property
    def active_companies(self) -> DataFrame:
        """Companies with activity this week."""
        return self.batch_user_weeks.select("company").distinct()

    @cached_property
    def active_history(self) -> DataFrame:
        """Stored user-weeks of the companies active this week."""
        return self.user_history.join(self.active_companies, "company", "left_semi")

    @cached_property
    def inactive_history(self) -> DataFrame:
        """Stored user-weeks of the other companies, which this run leaves as they are."""
        return self.user_history.join(self.active_companies, "company", "left_anti")

    @cached_property
    def active_sizes(self) -> DataFrame:
        """Head count and tier of the active companies, from their own roster rows only."""
        roster = CO.merge_roster(self.active_history, self.batch_user_weeks)
        return self.keep(CO.company_sizes(roster, self.settings.tier_bounds))

    @cached_property
    def sized_batch(self) -> DataFrame:
        return CO.attach_company_size(self.batch_user_weeks, self.active_sizes)

    @cached_property
    def refreshed_history(self) -> DataFrame:
        """Stored rows with the active companies' new head counts; the others as stored."""
        refreshed = CO.refresh_company_size(self.active_history, self.active_sizes, self.active_companies)
        return self.inactive_history.unionByName(refreshed)

    @cached_property
    def new_user_history(self) -> DataFrame:
        """Refreshed stored rows plus this week's, whole-row duplicates removed.

        The duplicates are removed over the whole history, as stored tables may
        already repeat rows; head counts were computed from the active
        companies' roster rows only.
        """
        moved = H.continue_weeks(self.sized_batch, self.active_history)
        return H.merge_history(self.refreshed_history, moved).select(*schemas.USER_WEEKS.fieldNames())

    @cached_property
    def continued_company_weeks(self) -> DataFrame:
        return H.continue_weeks(H.company_week_batch(self.sized_batch), self.active_history)

    @cached_property
    def tier_tables(self) -> DataFrame:
        return H.merge_history(self.tier_history.select(*schemas.TIER_WEEKS.fieldNames()), self.continued_company_weeks)

    # ---- the benchmark companies ----------------------------------------------

    @cached_property
    def champion_user_weeks(self) -> DataFrame:
        return self.keep(W.fill_missing_weeks(W.user_week_metrics(self.champions, self.settings)))

    @cached_property
    def champion_overrides(self) -> DataFrame:
        return CO.apply_company_overrides(CO.active_user_counts(self.champions), self.override_rules())

    @cached_property
    def champion_batch(self) -> DataFrame:
        """Company-week totals of the engaged champion users, with overrides applied."""
        kept = E.engaged_users(self.champion_user_weeks, self.settings.interest_threshold)
        totals = W.company_week_totals(kept)
        joined = totals.join(self.champion_overrides, "company", "left")
        return joined.select(*schemas.CHAMPION_WEEKS.fieldNames())

    @cached_property
    def continued_champion_weeks(self) -> DataFrame:
        return H.continue_weeks(self.champion_batch, self.champion_history)

    @cached_property
    def silent_champions(self) -> DataFrame:
        return H.carry_forward_inactive(self.champion_history, self.champions)

    @cached_property
    def champion_tables(self) -> DataFrame:
        """Stored champion weeks plus this run's, each with its report table if it has one."""
        stored = self.champion_history.select(*schemas.CHAMPION_WEEKS.fieldNames())
        merged = H.merge_history(stored, self.continued_champion_weeks.unionByName(self.silent_champions))
        return H.route(merged, self.champion_routes())
