"""vitrine: retail analytics for an online shop, written as Spark DataFrame jobs.

The library turns six raw operational tables (categories, products, customers,
orders, order lines and an order-status change log) into a validated store and
then into revenue, customer, product, basket and data-quality reports.

Layout:

* ``vitrine.sources``   -- declared schemas, raw reads, store validation, CSV I/O
* ``vitrine.functions`` -- column expressions: exact money rounding, period labels
* ``vitrine.operators`` -- reusable distributed operators (global ranking, pairs)
* ``vitrine.plans``     -- the analyses themselves, one function per report
* ``vitrine.streaming`` -- Structured Streaming jobs over the same tables
* ``vitrine.jobs``      -- entry points taking ``(spark, path)`` for every report
"""

__version__ = "0.1.0"
