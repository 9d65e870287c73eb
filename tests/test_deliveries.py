"""Redelivered calls are found behind one shuffle, which carries only the columns in use."""

from __future__ import annotations

from fixtures import raw_table
from test_plans import plan_text

from usagelens.operators.deliveries import first_deliveries


def test_nothing_is_sorted_before_the_shuffle_and_unused_columns_stay_behind(spark, tmp_path):
    raw_table(spark).write.parquet(str(tmp_path / "log"))
    calls = first_deliveries(spark.read.parquet(str(tmp_path / "log")))
    text = plan_text(calls.select("message_id", "event"))
    tree = text[: text.index("(1) Scan")]
    assert "Sort" not in tree[tree.index("Exchange") :]
    assert "context_locale" not in text.split("ReadSchema")[1].splitlines()[0]
    assert calls.columns == raw_table(spark).columns
