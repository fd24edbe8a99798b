"""Named jobs, each a function of ``(spark, root)``.

``root`` is a folder holding the tables as ``<root>/<table>.parquet``. Jobs
that only read return a lazy DataFrame over those files. Jobs that write
(loads, runs, streams) work in a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.

Modules: ``ledger`` (selections, checks and reports over the three ledger
tables), ``runs`` (load, finalize, reopen and their previews),
``movements`` (the movement stream, in batch and streaming), ``runlogs``
(logs of earlier runs).
"""
