"""Named queries that wrap jobs and operators, with default settings, as functions of ``(spark, tables)``.

``tables`` is the folder containing the input tables. Queries that write output use a scratch folder
and a working copy of the ledger, so they are dry runs and safe to rerun.

Where a query can be expressed in DuckDB SQL, the equivalent statement is defined as a constant above it.
"""
