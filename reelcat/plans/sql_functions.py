"""SQL-callable functions over the catalog and the payroll.

They are SQL user-defined functions whose bodies are queries: Spark
decorrelates each call into a join (a scalar lookup becomes an aggregated
outer join, a lateral table function an equi-join), so calling them for
every row of a table is one distributed query, not one lookup per row.
They read the tables through the temporary views ``movie``, ``movieexec``
and ``employees``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: certno -> the executive's name; NULL when there is none.
EXEC_NAME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION exec_name(k BIGINT) RETURNS STRING
RETURN (SELECT max(e.name) FROM movieexec e WHERE e.certno = k)
"""

#: studio name -> its movies (exact match); nothing for NULL.
STUDIO_MOVIES_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION movies_of_studio(s STRING)
RETURNS TABLE (title STRING, year INT, length INT)
RETURN SELECT m.title, m.year, m.length FROM movie m WHERE m.studioname = s
"""

#: employee id -> the employee's name; NULL when there is none.
EMPLOYEE_NAME_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION employee_name(k BIGINT) RETURNS STRING
RETURN (SELECT max(e.name) FROM employees e WHERE e.id = k)
"""


def bound_query(spark: SparkSession, sql: str, args: dict | list) -> DataFrame:
    """Run SQL with bind values (named ``:name`` markers for a dict, ``?``
    for a list): values are passed as typed literals, never pasted into the
    text, so quotes and wildcards in them stay data."""
    return spark.sql(sql, args=args)


#: Movies of one studio whose title matches a LIKE pattern, with bind values.
MOVIES_BY_PATTERN = """
SELECT title, year, length FROM movie
WHERE studioname = :studio AND title LIKE :pattern ESCAPE '!'
"""


#: One star's movies in a span of years.
MOVIES_OF_STAR = """
SELECT m.title, m.year, m.length, m.studioname, e.name AS producer
FROM movie m LEFT JOIN movieexec e ON e.certno = m.producerno
WHERE m.year BETWEEN :from_year AND :to_year
  AND EXISTS (SELECT 1 FROM starsin c
              WHERE c.movietitle = m.title AND c.movieyear = m.year AND c.starname = :star)
"""

STAR_MOVIES_IN_YEARS_SQL = """
select distinct m.title, m.year, m.length, m.studioname, e.name as producer
from starsin c join movie m on m.title = c.movietitle and m.year = c.movieyear
left join movieexec e on e.certno = m.producerno
where c.starname = 'Ysolde Marrowin' and m.year >= 1990 and m.year <= 1999
"""


def register_exec_name(spark: SparkSession, movieexec: DataFrame) -> None:
    movieexec.createOrReplaceTempView("movieexec")
    spark.sql(EXEC_NAME_FUNCTION)


def president_names(spark: SparkSession, studio: DataFrame, movieexec: DataFrame) -> DataFrame:
    """Every studio with its president's name, looked up by the SQL function."""
    register_exec_name(spark, movieexec)
    studio.createOrReplaceTempView("studio")
    return spark.sql("SELECT name, presno, exec_name(presno) AS president FROM studio")


PRESIDENT_NAME_FUNCTION_SQL = """
select s.name, s.presno, e.name as president
from studio s left join movieexec e on e.certno = s.presno
"""


def studio_movie_rows(spark: SparkSession, studio: DataFrame, movie: DataFrame) -> DataFrame:
    """Every studio with each of its movies, from the table function applied
    laterally."""
    movie.createOrReplaceTempView("movie")
    studio.createOrReplaceTempView("studio")
    spark.sql(STUDIO_MOVIES_FUNCTION)
    return spark.sql("SELECT s.name AS studio, m.title, m.year, m.length "
                     "FROM studio s, LATERAL movies_of_studio(s.name) m")


STUDIO_MOVIE_FUNCTION_SQL = """
select s.name as studio, m.title, m.year, m.length
from studio s join movie m on m.studioname = s.name
"""


def employee_names(spark: SparkSession, employees: DataFrame, payroll_changes: DataFrame) -> DataFrame:
    """Every payroll change naming an employee id, with the name from the
    SQL lookup function."""
    employees.createOrReplaceTempView("employees")
    payroll_changes.createOrReplaceTempView("payroll_changes")
    spark.sql(EMPLOYEE_NAME_FUNCTION)
    return spark.sql("SELECT seq, id, employee_name(id) AS name FROM payroll_changes "
                     "WHERE id IS NOT NULL")


EMPLOYEE_NAME_LOOKUP_SQL = """
select p.seq, p.id, e.name from payroll_changes p left join employees e on e.id = p.id
where p.id is not null
"""
