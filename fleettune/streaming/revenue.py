"""Incremental maintenance of monthly revenue from a stream of order versions.

An initial load aggregates the orders and stores their dates and amounts sorted by order ID. Each micro-batch then
looks up the stored rows that it supersedes, retracts them from the monthly totals and adds the new versions.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleettune.company.sales import MONTH_KEY, order_month_columns
from fleettune.concurrency import run_concurrently
from fleettune.functions.numeric import sum_money
from fleettune.operators.versions import DELETED, VERSION
from fleettune.sources.increments import SIGN, replaced_rows, start_versioned
from fleettune.sources.store import Draft, Store
from fleettune.streaming.sink import start_stream

MONTHLY_REVENUE = "monthly_revenue"
# The latest version of each order, including tombstones.
ORDER_AMOUNTS = "order_amounts"

_KEY = ["order_id"]
_COLUMNS = [*_KEY, "order_date", "total_amount"]


def start_revenue_stream(
    orders: DataFrame, versions: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly order count and revenue by applying a stream of ``versions`` to ``orders``.

    The table also has ``priced_orders``, which distinguishes a month with only null amounts from one that sums to zero.
    """
    if MONTHLY_REVENUE not in store.current():
        with store.publish() as draft:
            writes = [
                partial(
                    draft.replace,
                    MONTHLY_REVENUE,
                    _aggregate_monthly_revenue(
                        _compute_revenue_deltas(orders.withColumn(SIGN, F.lit(1)))
                    ),
                ),
                partial(
                    start_versioned,
                    draft,
                    ORDER_AMOUNTS,
                    orders.select(*_COLUMNS),
                    _KEY,
                ),
            ]
            run_concurrently(store.spark, writes)
    return start_stream(
        versions.select(*_COLUMNS, VERSION, DELETED),
        store,
        MONTHLY_REVENUE,
        _merge_versions,
        every,
    )


def _merge_versions(draft: Draft, batch: DataFrame) -> None:
    with replaced_rows(draft, ORDER_AMOUNTS, batch, _KEY) as changes:
        draft.replace(
            MONTHLY_REVENUE,
            _aggregate_monthly_revenue(
                draft.read(MONTHLY_REVENUE).unionByName(
                    _compute_revenue_deltas(changes)
                )
            ),
        )


def _compute_revenue_deltas(changes: DataFrame) -> DataFrame:
    amount, sign = F.col("total_amount"), F.col(SIGN)
    return changes.select(
        *order_month_columns(),
        sign.alias("total_orders"),
        (amount * sign).alias("total_revenue"),
        (amount.isNotNull().cast("int") * sign).alias("priced_orders"),
    )


def _aggregate_monthly_revenue(partial_totals: DataFrame) -> DataFrame:
    monthly_totals = partial_totals.groupBy(*MONTH_KEY).agg(
        F.sum("total_orders").alias("total_orders"),
        F.when(F.sum("priced_orders") > 0, sum_money("total_revenue")).alias(
            "total_revenue"
        ),
        F.sum("priced_orders").alias("priced_orders"),
    )
    return monthly_totals.filter(F.col("total_orders") > 0)
