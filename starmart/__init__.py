"""starmart: a retail sales warehouse built on Spark DataFrames.

The package turns flat order-line extracts into a star schema (customer,
product, location and calendar dimensions around a sales fact), checks it,
and answers business questions over it.

Layout:

- ``sources``: reading extracts and raw delivery feeds, the versioned
  table store, CSV export.
- ``functions``: column expressions (text-to-number and text-to-date
  conversion, exact rounding, guarded division, reusable measures).
- ``operators``: table-independent building blocks (best row per key,
  distributed surrogate keys, ranking, period
  comparison, data checks).
- ``plans``: the warehouse jobs and reports themselves.
- ``streaming``: Structured Streaming jobs over the delivery feed.
- ``jobs``: one function per named job, taking ``(spark, data_dir)``.
"""

__all__ = ["jobs"]
