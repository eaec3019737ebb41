"""The catalog jobs, composed from the generic operators.

Functions here take DataFrames (usually a ``Catalog``) and return
DataFrames; ``reelcat.jobs`` wires them to tables on disk.  A job whose
result can be stated in SQL has that statement beside it as a constant
(``*_SQL``), written for DuckDB over tables registered under their names,
which the tests use as an independent check.
"""
