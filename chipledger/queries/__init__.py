"""Entry points for every job and analysis: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` contains the input tables and is never modified. A query that loads, repairs or
exports runs on a :meth:`branch <chipledger.sources.warehouse.Warehouse.branch>` in shared scratch
storage, then reads back and returns its output, so it also serves as a dry run of the job.

Queries that can be expressed in SQL have an equivalent DuckDB statement named ``<NAME>_SQL``. It
is a reference implementation, not optimized for scale, and the tests compare the two.
"""
