"""userprism: per-user feature tables from multi-tenant activity exports, on Spark.

The library reads the raw daily exports of a shop-and-learning product (orders,
memberships, visits, product views, favourites, check-ins, exams, exercise answers,
community memberships and user records) and reduces them to one row per user key
(tenant, user) holding latest values, totals and time-ordered histories, plus the
operational reports a data team runs beside those features.

Everything is expressed with DataFrame operations and built-in expressions so that
Catalyst plans it and the work stays in the JVM:

* ``functions``  Column -> Column helpers (time text, JSON records, paid rule, prices).
* ``operators``  reusable table operators (aggregates, filters, versions, sessions,
  ranking, streaks, connected components).
* ``sources``    declared schemas and readers for Parquet, CSV and catalog partitions.
* ``sinks``      table, partition, CSV and merge-by-key publishing.
* ``plans``      the feature jobs and reports, each a ``DataFrame`` builder.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``sql``        SQL functions so analysts can write their own feature queries.
"""

__version__ = "0.1.0"
