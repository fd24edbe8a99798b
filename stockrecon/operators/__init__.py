"""Set-based ledger operators: selections, checks, reports and corrections.

Every operator takes DataFrames (usually a ``Ledger``) and returns a lazy
DataFrame, so Catalyst sees the whole plan: filters reach the Parquet scan,
only the named columns are read, and joins are planned by size at run time.
"""
