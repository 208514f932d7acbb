"""Directory searches: oracle comparison and term handling."""

import pytest

from bazaar.operators import directory
from bazaar.plans import jobs
from bazaar.sources.tables import SCHEMAS, StoreTables
from conftest import assert_same

CASES = [
    (jobs.user_search, directory.USER_SEARCH_SQL),
    (jobs.warehouse_search, directory.WAREHOUSE_SEARCH_SQL),
    (jobs.warehouse_inventory, directory.WAREHOUSE_INVENTORY_SQL),
    (jobs.warehouse_suppliers, directory.WAREHOUSE_SUPPLIERS_SQL),
    (jobs.supplier_search, directory.SUPPLIER_SEARCH_SQL),
    (jobs.supplier_products, directory.SUPPLIER_PRODUCTS_SQL),
    (jobs.archive_search, directory.ARCHIVE_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)


def test_user_details_nesting(spark, root01, duck01):
    rows = jobs.user_details(spark, root01).collect()
    n_active = duck01.execute("SELECT COUNT(*) FROM person WHERE is_active").fetchone()[0]
    assert len(rows) == n_active
    n_orders = duck01.execute(
        "SELECT COUNT(*) FROM shop_order o JOIN person p ON p.person_id = o.person_id AND p.is_active"
    ).fetchone()[0]
    assert sum(len(r.orders) for r in rows) == n_orders
    for r in rows:
        keys = [(o.order_date, o.order_id) for o in r.orders]
        assert keys == sorted(keys, reverse=True)
        ids = [a.address_id for a in r.addresses]
        assert ids == sorted(ids)


def test_supplier_words_in_order(spark):
    rows = [(1, "Acme Tools Ltd", None, None, True), (2, "Ltd Acme", None, None, True)]
    t = StoreTables(spark, frames={"wholesaler": spark.createDataFrame(rows, SCHEMAS["wholesaler"])})
    got = [r.wholesaler_id for r in directory.supplier_search(t, search="acme ltd").collect()]
    assert got == [1]
    assert directory.supplier_search(t, supplier_id="0").count() == 0
    assert directory.supplier_search(t, phone="12a").count() == 0


def test_wildcards_and_escapes(spark):
    rows = [(1, "50% off", "x", "Kent", True), (2, "500 off", "y", "Kent", True),
            (3, "a_b", "z", "Kent", True), (4, "axb", "w", "Kent", True)]
    t = StoreTables(spark, frames={"warehouse": spark.createDataFrame(rows, SCHEMAS["warehouse"])})
    ids = lambda term: sorted(r.warehouse_id for r in directory.warehouse_search(t, term).collect())
    assert ids("0%o") == [1, 2]
    assert ids("0\\%") == [1]
    assert ids("a_b") == [3, 4]
    assert ids("a\\_b") == [3]
    assert ids("\\a") == [3, 4]
