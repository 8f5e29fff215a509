"""Batch job that generates the standard company reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.company import sales, staff
from fleettune.functions import as_column
from fleettune.functions.text import full_name
from fleettune.operators.bags import union_all
from fleettune.sources.schemas import COMPANY_TABLES
from fleettune.sources.store import Release, Store
from fleettune.sources.tables import read_tables


def company_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six staff, department, revenue and customer reports and return the union of their rows."""
    tables = read_tables(spark, data_dir, COMPANY_TABLES)
    employees = tables["employees"]
    orders = tables["customer_orders"]
    # Two reports use the department list, so cache it to read and sort it only once.
    departments = staff.department_list(tables["departments"]).cache()
    try:
        with Store(spark, output_dir).publish() as draft:
            draft.replace_all(
                {
                    "department_staff": staff.active_department_staff(employees),
                    "high_earners": staff.high_earners(employees),
                    "employee_department": staff.employee_department(
                        employees, departments
                    ),
                    "departments": departments,
                    "monthly_revenue": sales.monthly_revenue(orders),
                    "customer_spend": sales.customer_spend(tables["customers"], orders),
                }
            )
    finally:
        departments.unpersist()
    return _union_reports(draft)


def _union_reports(reports: Release) -> DataFrame:
    year_month = F.col("order_year") * 100 + F.col("order_month")
    null_col = F.lit(None)
    columns_by_report = {
        "department_staff": ("employee_id", "full_name", "salary"),
        "high_earners": ("employee_id", full_name(), "salary"),
        "employee_department": ("employee_id", "department_name", null_col),
        "departments": ("department_id", "department_name", "budget"),
        "monthly_revenue": (year_month, null_col, "total_revenue"),
        "customer_spend": ("customer_id", "customer_name", "total_spent"),
    }
    return union_all(
        reports.read(name).select(
            F.lit(name).alias("report"),
            as_column(item_id).cast("long").alias("item_id"),
            as_column(label).cast("string").alias("label"),
            as_column(amount).cast("decimal(38,2)").alias("amount"),
        )
        for name, (item_id, label, amount) in columns_by_report.items()
    )
