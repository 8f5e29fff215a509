from datetime import date, datetime
from decimal import Decimal

import pytest

from fleettune.company import queries, sales, staff
from tests.support import (
    collect_sorted_rows,
    create_df,
    collect_rows,
    physical_plan,
    table,
)


def create_employees_df(spark, *rows):
    return table(
        spark,
        "employees",
        [{"employee_id": n, **row} for n, row in enumerate(rows, start=1)],
    )


def test_null_department_has_null_average(spark):
    salary_rows = [
        {"department_id": 1, "salary": Decimal(amount)} for amount in ("0.01", "0.02")
    ]
    employees_df = create_employees_df(
        spark,
        *salary_rows,
        {"department_id": 1},
        {"salary": Decimal(9)},
        {"department_id": 2}
    )
    averages = collect_sorted_rows(
        staff.salary_with_department_average(employees_df),
        "employee_id",
        "dept_avg_salary",
    )
    assert averages == [(1, 0.015), (2, 0.015), (3, 0.015), (4, None), (5, None)]
    differences = collect_rows(
        staff.salary_vs_department(employees_df), "employee_id", "diff_from_avg"
    )
    assert differences == [
        (3, None),
        (2, Decimal("0.01")),
        (1, Decimal("-0.01")),
        (5, None),
    ]


def test_pages_do_not_overlap_when_salaries_tie(spark):
    employees_df = create_employees_df(spark, *[{"salary": Decimal(5)}] * 12, {})
    pages = collect_sorted_rows(
        staff.top_paid_pages(employees_df),
        "null_order",
        "rank_no",
        "page_no",
        "employee_id",
    )
    assert [row[3] for row in pages] == [13, *range(1, 10), *range(1, 11)]
    assert [row[2] for row in pages] == ([1] * 5 + [2] * 5) * 2


def test_only_year_filter_includes_timestamps_after_midnight_on_last_day(spark):
    ddl = "employee_id long, email string, hire_date timestamp_ntz"
    year_end_hire_df = create_df(spark, ddl, [(1, None, datetime(2020, 12, 31, 9))])
    assert staff.hires_in_year(year_end_hire_df, 2020).count() == 1
    assert (
        staff.hired_between(
            year_end_hire_df, date(2020, 1, 1), date(2020, 12, 31)
        ).count()
        == 0
    )


def test_email_lookup_ignores_case_but_not_whitespace(spark):
    # These addresses are synthetic test data.
    addresses = ["jörg@example.com", "JÖRG@example.com", " jörg@example.com", None]
    employees_df = create_employees_df(
        spark, *[{"email": address} for address in addresses]
    )
    matches_df = staff.email_lookup(employees_df, "Jörg@Example.com")
    assert collect_sorted_rows(matches_df, "employee_id", "found_by_lower") == [
        (1, True),
        (2, False),
    ]
    assert collect_sorted_rows(
        staff.lower_case_email_lookup(employees_df, "Jörg@Example.com"), "employee_id"
    ) == [(1,)]


def test_null_customer_id_empties_only_the_not_in_result(spark):
    customers_df = table(spark, "customers", [{"customer_id": 1}, {"customer_id": 2}])
    delivered_rows = [
        {"order_id": 1, "customer_id": 1, "status": "Delivered"},
        {"order_id": 2, "status": "Delivered"},
    ]
    orders_df = table(spark, "customer_orders", delivered_rows)
    assert collect_sorted_rows(
        sales.customers_without_status(customers_df, orders_df), "customer_id"
    ) == [(2,)]
    not_in_rows = collect_sorted_rows(
        sales.customers_not_in_status(customers_df, orders_df), "status", "customer_id"
    )
    assert not_in_rows == [("Cancelled", 1), ("Cancelled", 2)]


@pytest.mark.parametrize(
    ("query", "options", "pushed"),
    [
        (
            queries.hires_in_year,
            {"year": 2019},
            "GreaterThanOrEqual(hire_date,2019-01-01)",
        ),
        (queries.employee_by_id, {"employee_id": "7"}, "EqualTo(employee_id,7)"),
        (queries.lower_case_email_lookup, {"email": "A@b"}, "EqualTo(email,a@b)"),
        (
            queries.active_or_department_staff,
            {},
            "Or(EqualTo(status,Active),EqualTo(department_id,1))",
        ),
        (queries.department_headcounts, {}, "In(department_id, [1,2,3])"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, tiny_dir, query, options, pushed):
    assert pushed in physical_plan(query(spark, tiny_dir, **options))


def test_monthly_revenue_prunes_unused_columns(spark, tiny_dir):
    plan = physical_plan(queries.monthly_revenue(spark, tiny_dir))
    assert "ReadSchema: struct<order_date:date,total_amount:decimal(18,2)>" in plan
