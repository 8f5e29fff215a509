"""Common slow forms of the company queries, each paired with its conventional optimized rewrite.

Not every rewrite is safe: some are equivalent only if the data has no nulls or no mixed case, and one changes
the query's semantics. ``fleettune.operators.audit`` reports which are equivalent on a given dataset.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleettune.company import sales, staff
from fleettune.operators.audit import RewritePair


def build_filter_rewrites(
    employees: DataFrame,
    email: str,
    department_id: int = 1,
    employee_id: int = 5,
    year: int = 2020,
) -> list[RewritePair]:
    """Build rewrites that prune columns or make a predicate sargable (usable by an index)."""
    key_columns = ["employee_id"]
    active_ids = employees.filter(staff.is_active()).select(*key_columns)
    member_ids = employees.filter(staff.in_department(department_id)).select(
        *key_columns
    )
    return [
        RewritePair(
            "select_columns",
            key_columns,
            before=staff.department_records(employees, department_id),
            after=staff.department_roster(employees, department_id),
        ),
        RewritePair(
            "email_case",
            key_columns,
            before=staff.email_lookup(employees, email),
            after=staff.lower_case_email_lookup(employees, email),
        ),
        RewritePair(
            "typed_key",
            key_columns,
            before=employees.filter(F.col("employee_id") == str(employee_id)),
            after=staff.employee_by_id(employees, employee_id),
        ),
        RewritePair(
            "hire_year",
            key_columns,
            before=employees.filter(F.year("hire_date") == year),
            after=staff.hired_between(employees, date(year, 1, 1), date(year, 12, 31)),
        ),
        RewritePair(
            "or_union",
            key_columns,
            before=staff.active_or_department_staff(employees, department_id),
            after=active_ids.union(member_ids).distinct(),
        ),
    ]


def build_join_rewrites(
    employees: DataFrame, customers: DataFrame, orders: DataFrame
) -> list[RewritePair]:
    """Build rewrites of subqueries, top-N queries and aggregations."""
    return [
        RewritePair(
            "not_in",
            ["customer_id"],
            before=sales.customers_not_in_status(customers, orders, [sales.DELIVERED]),
            after=sales.customers_without_status(customers, orders, sales.DELIVERED),
        ),
        RewritePair(
            "exists",
            ["customer_id"],
            before=sales.frequent_customers(customers, orders, more_than=0),
            after=sales.customers_with_orders(customers, orders),
        ),
        RewritePair(
            "department_average",
            ["employee_id", "dept_avg_salary"],
            before=staff.salary_with_department_average(employees),
            after=staff.salary_vs_department(employees),
        ),
        RewritePair(
            "top_five",
            ["employee_id"],
            before=employees.orderBy(*staff.salary_desc_order()).limit(5),
            after=staff.top_paid(employees, size=5),
        ),
        RewritePair(
            "having",
            ["department_id", "emp_count", "avg_salary"],
            before=staff.department_headcounts(employees),
            after=staff.department_salary_stats(employees),
        ),
    ]
