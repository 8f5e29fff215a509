"""Run the company reports on a directory of tables. ``options`` are forwarded to the underlying report function."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleettune.company import rewrites, sales, staff
from fleettune.operators.audit import audit_rewrites
from fleettune.operators.bags import bag_difference
from fleettune.operators.versions import apply_versions
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table

# Default address for email lookups.
PROBE_EMAIL = "Probe@Example.com"


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per calendar month."""
    return sales.monthly_revenue(read_table(spark, data_dir, "customer_orders"))


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and total spend per customer."""
    return sales.customer_spend(*_read_customers_and_orders(spark, data_dir))


def customers_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with at least one order."""
    return sales.customers_with_orders(*_read_customers_and_orders(spark, data_dir))


def frequent_customers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return customers whose order count exceeds a threshold."""
    return sales.frequent_customers(
        *_read_customers_and_orders(spark, data_dir), **options
    )


def customers_without_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with no delivered orders."""
    return sales.customers_without_status(
        *_read_customers_and_orders(spark, data_dir), sales.DELIVERED
    )


def customers_not_in_status(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return customers with no order in a status, using NOT IN; a null customer id empties that status's result."""
    return sales.customers_not_in_status(
        *_read_customers_and_orders(spark, data_dir), **options
    )


def department_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all departments with location and budget, sorted by name."""
    return staff.department_list(read_table(spark, data_dir, "departments"))


def department_records(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return all columns for one department's employees."""
    return staff.department_records(read_table(spark, data_dir, "employees"), **options)


def department_roster(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return name, title and salary for one department's employees, sorted by last name."""
    return staff.department_roster(read_table(spark, data_dir, "employees"), **options)


def active_department_staff(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return one department's active employees."""
    return staff.active_department_staff(
        read_table(spark, data_dir, "employees"), **options
    )


def active_or_department_staff(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Return employees who are active or belong to the given department."""
    return staff.active_or_department_staff(
        read_table(spark, data_dir, "employees"), **options
    )


def high_earners(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return employees whose salary exceeds a threshold."""
    return staff.high_earners(read_table(spark, data_dir, "employees"), **options)


def hires_in_year(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return employees hired in the given calendar year."""
    return staff.hires_in_year(read_table(spark, data_dir, "employees"), **options)


def hires_between(
    spark: SparkSession,
    data_dir: str,
    first_day: date | str = "2020-01-01",
    last_day: date | str = "2020-12-31",
) -> DataFrame:
    """Return employees hired within an inclusive date range."""
    return staff.hired_between(
        read_table(spark, data_dir, "employees"), first_day, last_day
    )


def email_lookup(
    spark: SparkSession, data_dir: str, email: str = PROBE_EMAIL
) -> DataFrame:
    """Look up employees by email case-insensitively, flagging rows that a lowercase lookup also matches."""
    return staff.email_lookup(read_table(spark, data_dir, "employees"), email)


def lower_case_email_lookup(
    spark: SparkSession, data_dir: str, email: str = PROBE_EMAIL
) -> DataFrame:
    """Look up employees by an email stored in lowercase, using predicate pushdown."""
    return staff.lower_case_email_lookup(
        read_table(spark, data_dir, "employees"), email
    )


def employee_by_id(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Look up an employee by id, given as an integer or a string."""
    return staff.employee_by_id(read_table(spark, data_dir, "employees"), **options)


def active_staff_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active employees with their departments, sorted by salary descending."""
    return staff.active_staff_departments(
        *_read_employees_and_departments(spark, data_dir)
    )


def department_payroll(
    spark: SparkSession, data_dir: str, department_id: int = 1
) -> DataFrame:
    """Return one department's employees with department name and salary."""
    employees, departments = _read_employees_and_departments(spark, data_dir)
    return staff.staff_with_department(
        staff.department_records(employees, department_id), departments
    )


def employee_department(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the given employee's department."""
    return staff.employee_department(
        *_read_employees_and_departments(spark, data_dir), **options
    )


def salary_with_department_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each salary with its department average, keeping employees without a department."""
    return staff.salary_with_department_average(
        read_table(spark, data_dir, "employees")
    )


def salary_vs_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between each salary and its department average."""
    return staff.salary_vs_department(read_table(spark, data_dir, "employees"))


def top_paid_pages(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the first two pages of employees by descending salary, once with nulls first and once with nulls last."""
    return staff.top_paid_pages(read_table(spark, data_dir, "employees"), **options)


def top_paid_page(
    spark: SparkSession, data_dir: str, page_no: int = 2, page_size: int = 5
) -> DataFrame:
    """Return one page of employees, sorted by salary descending."""
    return staff.top_paid(
        read_table(spark, data_dir, "employees"), page_size, (page_no - 1) * page_size
    )


def department_headcounts(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return headcount and average salary for the given departments, regardless of employee status."""
    return staff.department_headcounts(
        read_table(spark, data_dir, "employees"), **options
    )


def department_salary_stats(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return headcount and average, maximum and minimum salary of active employees in the given departments."""
    return staff.department_salary_stats(
        read_table(spark, data_dir, "employees"), **options
    )


def compare_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiset difference of the orders before and after applying the change log, ignoring order ids."""
    before = read_table(spark, data_dir, "customer_orders")
    after = apply_versions(
        before, read_table(spark, data_dir, "order_versions"), ["order_id"]
    )
    return bag_difference(before.drop("order_id"), after.drop("order_id"))


def rewrite_audit_filters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each filter rewrite returns the same rows as the original query, and store mismatches."""
    pairs = rewrites.build_filter_rewrites(
        read_table(spark, data_dir, "employees"), PROBE_EMAIL
    )
    return audit_rewrites(Store(spark, output_dir), pairs)


def rewrite_audit_joins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that each subquery, top-N or aggregation rewrite returns the same rows, and store mismatches."""
    employees = read_table(spark, data_dir, "employees")
    pairs = rewrites.build_join_rewrites(
        employees, *_read_customers_and_orders(spark, data_dir)
    )
    return audit_rewrites(Store(spark, output_dir), pairs)


def _read_customers_and_orders(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "customers"), read_table(
        spark, data_dir, "customer_orders"
    )


def _read_employees_and_departments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(
        spark, data_dir, "departments"
    )
