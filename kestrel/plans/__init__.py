"""Named queries over a folder of input tables.

Each query is a function ``(spark, tables) -> DataFrame`` where ``tables`` is
the folder holding the parquet tables (``txn_lines``, ``text_lines``, ...).
Where a query's result can be stated in plain SQL, a DuckDB statement over
the same tables sits beside it as a module constant; the tests compare the
two.
"""
