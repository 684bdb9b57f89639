"""ledgerline: retail-banking feeds turned into clean, checked Spark tables.

The package is a set of plain ``DataFrame -> DataFrame`` transforms shared by
batch and Structured Streaming jobs, with I/O kept at the edges:

* ``sources``    reading the landed feeds (Parquet tables, CSV folders) and sinks
* ``functions``  column expressions for cleaning and validating values
* ``operators``  reusable table operators: conforming, quality rules, top-1 per
                 key, change capture (SCD types 1 and 2), activity measures
* ``streaming``  incremental ingestion, stateful de-duplication, keyed upserts
* ``plans``      the banking jobs themselves, one function per published table
"""

__version__ = "0.1.0"
