"""lendlake: a Spark-native lakehouse for consumer-credit data.

Staged customer, account, product and payment rows are refined into bronze,
silver and gold tables and published as a star schema with full dimension
history.  Every transform is a DataFrame function; reading and writing happen
at the edges, in ``lendlake.sources`` and the jobs of ``lendlake.plans``.

Packages
--------
``functions``   column expressions: names, date keys, row digests, seeded draws
``operators``   reusable DataFrame operators: latest row per key, code lookups,
                slowly changing dimensions, surrogate keys, rule checks
``sources``     lake tables, staging inputs, JDBC, CSV and message logs
``plans``       the table builds and jobs: staging, bronze, silver, gold,
                warehouse, analytics and data generation
``streaming``   change-event decoding and replication with Structured Streaming
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
