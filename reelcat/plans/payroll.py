"""Payroll: raises by employee id, hires with the next ids, the whole batch,
and totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators.changes import increment_by_key, stamp_rows

EMPLOYEE_COLUMNS = ["id", "name", "salary", "created_date"]


def raises(payroll_changes: DataFrame) -> DataFrame:
    return payroll_changes.filter(F.col("kind") == "raise").select("seq", "id", "amount")


def hires(payroll_changes: DataFrame) -> DataFrame:
    return payroll_changes.filter(F.col("kind") == "hire").select("seq", "name", "amount")


def raise_salaries(employees: DataFrame, payroll_changes: DataFrame) -> DataFrame:
    """Every employee with the salary after all its raises (a NULL old
    salary or any NULL amount gives NULL) and the count of raises applied."""
    raised = increment_by_key(employees, raises(payroll_changes), "id", "salary", "amount", "raises")
    return raised.select("id", "name", "salary", "raises", "created_date")


RAISE_SALARIES_SQL = """
with r as (
  select id, sum(amount) as total, count(*) as n, bool_or(amount is null) as has_null
  from payroll_changes where kind = 'raise' and id is not null group by id
)
select e.id, e.name,
       case when r.id is null then e.salary when r.has_null then null
            else cast(e.salary + r.total as decimal(18,2)) end as salary,
       coalesce(r.n, 0) as raises
from employees e left join r on r.id = e.id
"""


def hire_employees(employees: DataFrame, payroll_changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Hire rows as new employees: id = largest existing id plus the rank by
    seq, salary = amount, created_date = now."""
    stamped = stamp_rows(hires(payroll_changes), employees, "id", "seq", "created_date", now)
    return stamped.select("seq", "id", "name", F.col("amount").cast("decimal(18,2)").alias("salary"),
                          "created_date")


HIRE_EMPLOYEES_SQL = """
select seq, (select max(id) from employees) + row_number() over (order by seq) as id, name,
       amount as salary, timestamp '2026-12-31 00:00:00' as created_date
from payroll_changes where kind = 'hire'
"""


def apply_payroll_changes(employees: DataFrame, payroll_changes: DataFrame,
                          now: dt.datetime) -> DataFrame:
    """Hires first, then raises on the enlarged table."""
    hired = hire_employees(employees, payroll_changes, now).select(*EMPLOYEE_COLUMNS)
    enlarged = employees.select(*EMPLOYEE_COLUMNS).unionByName(hired)
    raised = increment_by_key(enlarged, raises(payroll_changes), "id", "salary", "amount", "raises")
    return raised.select(*EMPLOYEE_COLUMNS)


APPLY_PAYROLL_CHANGES_SQL = """
with h as (
  select (select max(id) from employees) + row_number() over (order by seq) as id, name,
         amount as salary, timestamp '2026-12-31 00:00:00' as created_date
  from payroll_changes where kind = 'hire'
), e as (
  select id, name, salary, created_date from employees union all select * from h
), r as (
  select id, sum(amount) as total, bool_or(amount is null) as has_null
  from payroll_changes where kind = 'raise' and id is not null group by id
)
select e.id, e.name,
       case when r.id is null then e.salary when r.has_null then null
            else cast(e.salary + r.total as decimal(18,2)) end as salary,
       e.created_date
from e left join r on r.id = e.id
"""


def total_salary(employees: DataFrame) -> DataFrame:
    """One row: employees and the exact sum of known salaries."""
    return employees.agg(F.count(F.lit(1)).alias("employees"),
                         F.sum("salary").cast("decimal(28,2)").alias("total_salary"))


TOTAL_SALARY_SQL = "select count(*) as employees, sum(salary) as total_salary from employees"
