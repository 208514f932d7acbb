"""bazaar: retail analytics and store operations as Spark DataFrame jobs.

The package turns an online store's normalised tables (people, products,
categories, warehouses, stock, suppliers, orders, order lines, payments) and
its raw request log into reports, searches, time series, cart and checkout
results, and validated bulk changes.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans the work and it runs unchanged
on a laptop or a large cluster.

Layout:

- ``sources``   typed loading of the store tables, snapshot publishing,
                key and foreign-key checks
- ``functions`` column helpers: search patterns, lenient number parsing,
                field validation, money and profit tiers
- ``operators`` the store's queries and changes, grouped by area
- ``plans``     runnable jobs: each takes ``(spark, root)`` and returns a
                DataFrame; the dashboards and batch change jobs live here
- ``streaming`` Structured Streaming forms of the cart fold and checkout
"""

__version__ = "0.1.0"
