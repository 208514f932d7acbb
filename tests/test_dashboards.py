"""Ranked lists keep their order inside the dashboards."""

from bazaar.operators import catalog, reports
from bazaar.plans import jobs


def test_ranked_lists_keep_their_order(spark, root01, duck01):
    found = jobs.storefront_dashboard(spark, root01).filter("section = 'newest'").orderBy("position").collect()
    expected = duck01.execute(catalog.NEWEST_PRODUCTS_SQL).fetchall()
    assert [(r.position, int(r.detail)) for r in found] == [(i + 1, row[0]) for i, row in enumerate(expected)]
    found = jobs.admin_dashboard(spark, root01).filter("section = 'best_sellers'").orderBy("position").collect()
    expected = duck01.execute(reports.BEST_SELLERS_SQL).fetchall()
    assert [(r.position, int(r.detail), int(r.value)) for r in found] == [
        (i + 1, row[0], row[2]) for i, row in enumerate(expected)]
