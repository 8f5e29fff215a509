"""Reports on employees and departments.

String comparisons are exact, and a null fails only the predicate that references it. Null salaries sort first
in descending order unless a function documents otherwise.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions.numeric import rounded_ratio, integer_divide
from fleettune.functions.text import full_name, unicode_lower, unicode_upper
from fleettune.operators.bags import union_all
from fleettune.operators.joins import join_aggregate
from fleettune.operators.ranking import RANK, paginate

ACTIVE = "Active"


def is_active() -> Column:
    """Return a predicate matching employees whose status is exactly ``Active``."""
    return F.col("status") == ACTIVE


def in_department(department_id: int) -> Column:
    """Return a predicate matching employees in the given department."""
    return F.col("department_id") == department_id


def salary_desc_order(unknown_first: bool = True) -> list[Column]:
    """Return sort keys for salary descending, with id as a tiebreaker so that pages never overlap."""
    salary_desc = (
        F.desc_nulls_first("salary") if unknown_first else F.desc_nulls_last("salary")
    )
    return [salary_desc, F.asc("employee_id")]


def department_records(employees: DataFrame, department_id: int = 1) -> DataFrame:
    """Return all columns for one department's employees."""
    return employees.filter(in_department(department_id))


def department_roster(employees: DataFrame, department_id: int = 1) -> DataFrame:
    """Return full name, title and salary for one department's employees, sorted by last name."""
    members = department_records(employees, department_id)
    return members.orderBy(F.asc_nulls_last("last_name"), "employee_id").select(
        *_roster_columns()
    )


def active_department_staff(employees: DataFrame, department_id: int = 1) -> DataFrame:
    """Return full name, title and salary for one department's active employees."""
    return employees.filter(in_department(department_id) & is_active()).select(
        *_roster_columns()
    )


def active_or_department_staff(
    employees: DataFrame, department_id: int = 1
) -> DataFrame:
    """Return employees who are active or belong to the given department, each once.

    The OR predicate is pushed down to a single scan; a union of two filters would add a scan and a shuffle.
    """
    filtered = employees.filter(is_active() | in_department(department_id))
    return filtered.select("employee_id", "first_name", "last_name", "status")


def high_earners(employees: DataFrame, above: int = 50_000) -> DataFrame:
    """Return employees whose salary is strictly greater than ``above``."""
    return employees.filter(F.col("salary") > above).select(
        "employee_id", "first_name", "last_name", "salary"
    )


def hired_between(
    employees: DataFrame, first_day: date | str, last_day: date | str
) -> DataFrame:
    """Return employees hired between ``first_day`` and ``last_day``, inclusive."""
    in_period = F.col("hire_date").between(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    )
    return employees.filter(in_period).select("employee_id", "email", "hire_date")


def hires_in_year(employees: DataFrame, year: int = 2020) -> DataFrame:
    """Return employees hired in the given calendar year.

    Unlike ``year(hire_date)``, a half-open range is pushed down to the Parquet scan, and unlike a closed range
    it is also correct for timestamps.
    """
    hire_date = F.col("hire_date")
    in_year = (hire_date >= date(year, 1, 1)) & (hire_date < date(year + 1, 1, 1))
    return employees.filter(in_year).select("employee_id", "email", "hire_date")


def email_lookup(employees: DataFrame, email: str) -> DataFrame:
    """Look up employees by email case-insensitively. ``found_by_lower`` flags addresses stored in lowercase."""
    return employees.filter(
        unicode_upper("email") == unicode_upper(F.lit(email))
    ).select(
        "employee_id",
        "first_name",
        "last_name",
        "email",
        _matches_lowercase_email(email).alias("found_by_lower"),
    )


def lower_case_email_lookup(employees: DataFrame, email: str) -> DataFrame:
    """Look up employees by lowercased email. The filter is pushed down but misses addresses not stored in lowercase."""
    return employees.filter(_matches_lowercase_email(email)).select(
        "employee_id", "first_name", "last_name", "email"
    )


def employee_by_id(employees: DataFrame, employee_id: int | str = 5) -> DataFrame:
    """Look up an employee by id, given as an integer or a string. The argument is cast, never the column."""
    matched = employees.filter(F.col("employee_id") == F.lit(employee_id).cast("long"))
    return matched.select("employee_id", "first_name", "last_name", "job_title")


def department_list(departments: DataFrame) -> DataFrame:
    """Return all departments with location and budget, sorted by name."""
    projected = departments.select(
        "department_id", "department_name", "location", "budget"
    )
    return projected.orderBy(F.asc_nulls_last("department_name"), "department_id")


def staff_with_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Join employees to their department name, dropping those with a null or unmatched ``department_id``."""
    return employees.join(departments, "department_id").select(
        "employee_id", full_name().alias("employee_name"), "department_name", "salary"
    )


def active_staff_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Return active employees with their department name, sorted by salary descending."""
    return staff_with_department(employees.filter(is_active()), departments).orderBy(
        *salary_desc_order()
    )


def employee_department(
    employees: DataFrame, departments: DataFrame, employee_id: int = 1
) -> DataFrame:
    """Return the given employee's name and department."""
    employee = employees.filter(F.col("employee_id") == employee_id)
    return staff_with_department(employee, departments).drop("salary")


def salary_with_department_average(employees: DataFrame) -> DataFrame:
    """Return each salary with its department average, which is null for employees without a department."""
    return _join_department_payroll(employees, "left").select(
        "employee_id", full_name().alias("employee_name"), "salary", "dept_avg_salary"
    )


def salary_vs_department(employees: DataFrame) -> DataFrame:
    """Return each salary's difference from its department average, dropping employees without a department."""
    salary_count = F.col("paid_staff")
    diff_from_avg = rounded_ratio(
        F.col("salary") * salary_count - F.col("payroll"), salary_count
    )
    return (
        _join_department_payroll(employees, "inner")
        .orderBy("department_id", *salary_desc_order())
        .select(
            "employee_id",
            "department_id",
            full_name().alias("employee_name"),
            "salary",
            "dept_avg_salary",
            diff_from_avg.alias("diff_from_avg"),
        )
    )


def top_paid(
    employees: DataFrame, size: int = 5, offset: int = 0, unknown_first: bool = True
) -> DataFrame:
    """Return one page of employees, sorted by salary descending."""
    return paginate(employees, salary_desc_order(unknown_first), size, offset).select(
        RANK, *_roster_columns()
    )


def top_paid_pages(
    employees: DataFrame, page_size: int = 5, pages: int = 2
) -> DataFrame:
    """Return the first pages of employees by descending salary, once with nulls first and once with nulls last."""
    page_no = (integer_divide(F.col(RANK) - 1, page_size) + 1).cast("int")
    rankings = [
        top_paid(
            employees, page_size * pages, unknown_first=null_order == "first"
        ).select(
            F.lit(null_order).alias("null_order"),
            RANK,
            page_no.alias("page_no"),
            "employee_id",
            "full_name",
            "job_title",
            "salary",
        )
        for null_order in ("first", "last")
    ]
    return union_all(rankings)


def department_headcounts(
    employees: DataFrame, department_ids: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return headcount and average salary for the given departments, regardless of employee status."""
    salary_stats = _aggregate_salary_stats(employees).filter(
        F.col("department_id").isin(*department_ids)
    )
    return salary_stats.select("department_id", "emp_count", "avg_salary")


def department_salary_stats(
    employees: DataFrame, department_ids: Sequence[int] = (1, 2, 3), more_than: int = 1
) -> DataFrame:
    """Return salary statistics of active employees for each given department with more than ``more_than`` of them."""
    active_employees = employees.filter(
        F.col("department_id").isin(*department_ids) & is_active()
    )
    salary_stats = _aggregate_salary_stats(active_employees).filter(
        F.col("emp_count") > more_than
    )
    return salary_stats.orderBy(F.desc_nulls_first("avg_salary"), "department_id")


def _roster_columns() -> list:
    return ["employee_id", full_name().alias("full_name"), "job_title", "salary"]


def _matches_lowercase_email(email: str) -> Column:
    return F.col("email") == unicode_lower(F.lit(email))


def _mean_salary() -> Column:
    # avg() of a decimal is limited to 6 decimal places, and a sum of doubles depends on row order.
    return F.try_divide(F.sum("salary").cast("double"), F.count("salary"))


def _aggregate_salary_stats(employees: DataFrame) -> DataFrame:
    return employees.groupBy("department_id").agg(
        F.count("*").alias("emp_count"),
        _mean_salary().alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )


def _join_department_payroll(employees: DataFrame, how: str) -> DataFrame:
    payrolls = employees.groupBy("department_id").agg(
        F.sum("salary").alias("payroll"),
        F.count("salary").alias("paid_staff"),
        _mean_salary().alias("dept_avg_salary"),
    )
    return join_aggregate(employees, payrolls, ["department_id"], how)
