"""Deterministic change reports compared with independent DuckDB SQL."""

import pytest

from bazaar.operators import masterdata
from bazaar.plans import jobs
from conftest import assert_same

CASES = [
    (jobs.remove_stock, masterdata.REMOVE_STOCK_SQL),
    (jobs.unlink_supplier_products, masterdata.UNLINK_SUPPLIER_PRODUCTS_SQL),
    (jobs.link_supplier_products, masterdata.LINK_SUPPLIER_PRODUCTS_SQL),
    (jobs.restore_entities, masterdata.RESTORE_ENTITIES_SQL),
    (jobs.archive_products, masterdata.ARCHIVE_PRODUCTS_SQL),
    (jobs.archive_categories, masterdata.ARCHIVE_CATEGORIES_SQL),
    (jobs.archive_warehouses, masterdata.ARCHIVE_WAREHOUSES_SQL),
    (jobs.archive_suppliers, masterdata.ARCHIVE_SUPPLIERS_SQL),
    (jobs.archive_users, masterdata.ARCHIVE_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)


def test_account_reports_match_sql(spark, root01, duck01):
    from bazaar.operators import accounts

    assert_same(jobs.verify_emails(spark, root01), duck01, accounts.VERIFY_EMAILS_SQL)
    assert_same(jobs.add_addresses(spark, root01), duck01, accounts.ADD_ADDRESSES_SQL)


def test_refresh_matches_sql(spark, root01, duck01):
    from bazaar.operators import orders

    assert_same(jobs.refresh_order_status(spark, root01), duck01, orders.refresh_order_status_sql(jobs.DEFAULT_AS_OF))
