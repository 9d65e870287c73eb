"""Report queries and jobs over a folder of stored tables.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame; the jobs
(``run_daily_job``, ``run_weekly_company_job``, ``run_champion_job``) also
write their tables to a :class:`usagelens.sources.ReportStore`.
"""
