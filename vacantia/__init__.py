"""vacantia: find property still recorded under deceased owners, on Spark.

The package links land-tax owner records to a national death register and
builds map layers and audit tables from the result. Everything is expressed
with DataFrame operations and built-in column functions so that Catalyst can
prune, push down and plan the work for national-scale registers.

Layout:

* ``functions``  column expressions: dates, names, addresses, WKB geometry
* ``sources``    table schemas, readers, column mapping and table sinks
* ``operators``  reusable DataFrame stages: sole owners, linkage, summaries
* ``plans``      complete reports and audits built from the operators
* ``streaming``  incremental jobs fed by monthly register deliveries
* ``jobs``       one entry point per report taking ``(spark, tables_dir)``
"""

from datetime import date

DEFAULT_AS_OF = date(2026, 1, 1)

__all__ = ["DEFAULT_AS_OF"]
