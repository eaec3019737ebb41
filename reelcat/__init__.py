"""reelcat: movie-catalog analytics on Spark.

Reports, searches, nested-table ETL, rule-based change batches and constraint
validation over a five-table movie catalog (studio, movieexec, moviestar,
movie, starsin) and a small payroll, all written as DataFrame / Spark SQL
transformations.

Layout:
    sources    declared schemas, catalog loading, versioned table store, JDBC
    functions  Column expressions: text, money formatting, seeded draws, lists
    operators  generic DataFrame operators: filters, joins, aggregates,
               windows, sampling, table changes, constraint checks
    plans      the catalog jobs built from those operators
    streaming  the change feeds applied as Structured Streaming queries
    jobs       one entry point per job, taking (spark, folder)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
