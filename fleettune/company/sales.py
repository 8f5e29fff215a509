"""Reports on customers and their orders.

Orders are pre-aggregated to one row per customer before joining to customers, so a customer with a large share
of all orders does not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.functions import as_list
from fleettune.functions.numeric import sum_money, zero_if_null
from fleettune.functions.text import full_name
from fleettune.operators.bags import union_all
from fleettune.operators.joins import not_in

DELIVERED = "Delivered"
MONTH_KEY = ["order_year", "order_month"]


def order_month_columns() -> list[Column]:
    """Return the order's calendar year and month columns; both are null if ``order_date`` is null."""
    return [
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
    ]


def sort_by_month(monthly_totals: DataFrame) -> DataFrame:
    """Sort monthly rows by year and month, with nulls last."""
    return monthly_totals.orderBy(*[F.asc_nulls_last(column) for column in MONTH_KEY])


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return order count and exact revenue per calendar month, regardless of order status."""
    monthly_totals = orders.groupBy(*order_month_columns()).agg(
        F.count("*").alias("total_orders"),
        sum_money("total_amount").alias("total_revenue"),
    )
    return sort_by_month(monthly_totals)


def customer_spend(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count and total spend per customer with orders. Customers who share a name are not merged."""
    customer_totals = orders.groupBy("customer_id").agg(
        F.count("*").alias("total_orders"),
        sum_money("total_amount").alias("total_spent"),
    )
    return customers.join(customer_totals, "customer_id").select(
        "customer_id", full_name().alias("customer_name"), "total_orders", "total_spent"
    )


def customers_with_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return customers with at least one order."""
    return customers.join(_distinct_customer_ids(orders), "customer_id", "left_semi")


def frequent_customers(
    customers: DataFrame, orders: DataFrame, more_than: int = 1
) -> DataFrame:
    """Return customers with strictly more than ``more_than`` orders, along with their order counts."""
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("total_orders"))
    joined = customers.join(order_counts, "customer_id", "left").withColumn(
        "total_orders", zero_if_null("total_orders")
    )
    return joined.filter(F.col("total_orders") > more_than)


def customers_without_status(
    customers: DataFrame, orders: DataFrame, status: str = DELIVERED
) -> DataFrame:
    """Return customers with no order in the given status. Orders with a null ``customer_id`` are ignored."""
    return customers.join(
        _distinct_customer_ids(orders.filter(F.col("status") == status)),
        "customer_id",
        "left_anti",
    )


def customers_not_in_status(
    customers: DataFrame,
    orders: DataFrame,
    statuses: Sequence[str] = (DELIVERED, "Cancelled"),
) -> DataFrame:
    """For each status, return the customers with no order in that status, using SQL ``NOT IN`` semantics.

    A single order with a null ``customer_id`` could belong to any customer, so its status returns no rows.
    """
    return union_all(
        not_in(
            customers, orders.filter(F.col("status") == status), "customer_id"
        ).select(F.lit(status).alias("status"), *customers.columns)
        for status in as_list(statuses)
    )


def _distinct_customer_ids(orders: DataFrame) -> DataFrame:
    return orders.select("customer_id").distinct()
