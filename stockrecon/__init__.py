"""stockrecon: reconcile purchase orders, order lines and inventory on Spark.

The package finds order lines whose on-order placeholder has reached zero,
previews and applies their finalization as set-based DataFrame transforms,
verifies the new state before publishing the three ledger tables together,
reopens lines that were closed too early, and reports on receipt status,
counter drift, broken links, inventory movements and earlier run logs.

Layout:

* ``model``       table names, fixed schemas, the ``Ledger`` value.
* ``functions``   reusable column expressions (predicates, parsing, numbering).
* ``sources``     readers: typed ledger files, JDBC, movement stream, run logs.
* ``operators``   selections, integrity checks, reports, table corrections.
* ``plans``       whole runs: finalize, reopen, restart, restore.
* ``sinks``       versioned snapshot store, audit trail, JDBC export.
* ``streaming``   Structured Streaming jobs over the movement stream.
* ``jobs``        one callable per named job, taking ``(spark, root)``.
"""

from stockrecon.model import Ledger

__all__ = ["Ledger"]
