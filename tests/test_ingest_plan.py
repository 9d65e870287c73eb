"""Ingestion and reports of a large log: input splits are not sorted."""

from __future__ import annotations

from fixtures import raw_table, settings_table
from test_plans import plan_text

from usagelens.plans import daily, ingest
from usagelens.plans.context import ReportContext
from usagelens.sources.store import ReportStore


def test_ingestion_sorts_only_shuffled_rows(spark, tables_dir):
    stored = {}

    class Store:
        def write_run(self, job, run, tables, **options):
            stored.update(tables)

    ingest.run_ingest(spark, tables_dir(spark, {"activity_raw": raw_table(spark)}), Store(), "2021-06-23")
    text = plan_text(stored["activity"])
    tree = text[: text.index("(1) Scan")]
    assert "Sort" not in tree[tree.rindex("Exchange") :]


def test_the_daily_counts_sort_no_rows(spark, tables_dir, tmp_path, monkeypatch):
    kept = []
    monkeypatch.setattr(ReportContext, "keep", lambda self, df: kept.append(df) or df)
    ctx = ReportContext(spark, tables_dir(spark, {"activity_raw": raw_table(spark), "report_settings": settings_table(spark)}))
    daily.extend_event_counts(ctx, ReportStore(spark, str(tmp_path / "store")))
    text = plan_text(kept[0])
    assert "HashAggregate" in text and "Sort" not in text
    assert kept[0].agg({"last_day": "max"}).first()[0] == ctx.cleansed().agg({"day": "max"}).first()[0]
