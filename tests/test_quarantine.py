"""Load checks: the counts law and the rules, on the odd table set."""

import os

import pytest
from pyspark.sql import functions as F

from bazaar.sources.quarantine import check_tables
from bazaar.sources.tables import TABLES, StoreTables
from conftest import data_dir


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_counts_law_on_odd_tables(spark, odd_root):
    t = StoreTables(spark, odd_root)
    valid, bad = check_tables(t)
    bad = bad.cache()
    per = {r.table_name: r.n for r in bad.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name in TABLES:
        assert valid[name].count() + per.get(name, 0) == getattr(t, name).count(), name
    rules = {r.rule for r in bad.select("rule").distinct().collect()}
    assert rules <= {"key_null", "key_repeated", "missing_reference"}


def test_clean_tables_keep_almost_everything(spark):
    t = StoreTables(spark, data_dir("sf0.001"))
    valid, bad = check_tables(t, ["category", "warehouse", "product"])
    assert bad.count() == 0
    assert valid["product"].count() == t.product.count()


def test_only_keys_are_shuffled(spark, capsys):
    """Whole rows are held against the short list of broken keys as they are read."""
    valid, bad = check_tables(StoreTables(spark, data_dir("sf0.001")), ["order_line", "request_log"])
    for df in (*valid.values(), bad):
        df.explain()
        assert "hashpartitioning" not in capsys.readouterr().out


def test_first_failed_rule_on_made_up_rows(spark):
    t = StoreTables(spark, frames={
        "shop_order": spark.createDataFrame([(1,)], "order_id long"),
        "order_line": spark.createDataFrame(
            [(1, 1), (2, 1), (2, 9), (3, 9), (4, None), (None, 9)], "order_line_id long, order_id long")})
    valid, bad = check_tables(t, ["order_line"])
    assert [r.order_line_id for r in valid["order_line"].collect()] == [1]
    assert sorted((r.row_key or 0, r.rule) for r in bad.collect()) == [
        (0, "key_null"), (2, "key_repeated"), (2, "key_repeated"), (3, "missing_reference"), (4, "missing_reference")]
