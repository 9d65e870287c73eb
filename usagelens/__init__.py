"""Product-usage analytics on Spark.

Turns a clickstream of tracking calls into usage reports: what each company
used on the latest day and has never used, gap-free weekly activity per user
and company, company size tiers, and quartile-based engagement scores for a
set of benchmark companies. Every step is a DataFrame transformation, so the
work runs distributed on Spark and scales with the event log.
"""

__version__ = "0.1.0"
