"""Catalog jobs compared with independent DuckDB SQL."""

import pytest

from bazaar.operators import catalog
from bazaar.plans import jobs
from conftest import assert_same

CASES = [
    (jobs.highest_priced_products, catalog.HIGHEST_PRICED_PRODUCTS_SQL),
    (jobs.lowest_priced_products, catalog.LOWEST_PRICED_PRODUCTS_SQL),
    (jobs.newest_products, catalog.NEWEST_PRODUCTS_SQL),
    (jobs.most_ordered_products, catalog.MOST_ORDERED_PRODUCTS_SQL),
    (jobs.featured_products, catalog.FEATURED_PRODUCTS_SQL),
    (jobs.most_stocked_products, catalog.MOST_STOCKED_PRODUCTS_SQL),
    (jobs.catalog_search, catalog.CATALOG_SEARCH_SQL),
    (jobs.product_details, catalog.PRODUCT_DETAILS_SQL),
    (jobs.product_suppliers, catalog.PRODUCT_SUPPLIERS_SQL),
    (jobs.product_supplier_listing, catalog.PRODUCT_SUPPLIER_LISTING_SQL),
    (jobs.product_picklist, catalog.PRODUCT_PICKLIST_SQL),
    (jobs.category_search, catalog.CATEGORY_SEARCH_SQL),
    (jobs.catalog_badges, catalog.CATALOG_BADGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root01, duck01, job, sql):
    assert_same(job(spark, root01), duck01, sql)
