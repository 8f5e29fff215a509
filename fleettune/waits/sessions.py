"""Reports on waiting sessions, blocking chains and deadlocks.

A poll lists an instance's sessions at a point in time. ``blocking_session`` references a session in the same poll.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.operators.bags import deduplicate_by_key
from fleettune.operators.chains import MAX_COLLECTED_NODES, resolve_pointer_chains
from fleettune.operators.ranking import RANK, first_per_group, top_per_group
from fleettune.sources.schemas import POLL_KEY, STATEMENT_KEY, TABLES
from fleettune.waits.events import is_non_idle_wait

# SQL command that kills a session, formatted with its sid and serial number.
_KILL_STATEMENT_TEMPLATE = "ALTER SYSTEM KILL SESSION '%s,%s' IMMEDIATE"


def deduplicate_samples(samples_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate samples by instance, poll time and sid, returning the key and the given columns."""
    return deduplicate_by_key(samples_df, TABLES["session_samples"].key, *columns)


def is_waiting_user() -> Column:
    """Match samples of active user sessions in a non-idle wait."""
    return (
        (F.col("status") == "ACTIVE")
        & F.col("username").isNotNull()
        & is_non_idle_wait()
    )


def is_blocked() -> Column:
    """Match samples that have a blocking session."""
    return F.col("blocking_session").isNotNull()


def waiting_sessions(samples_df: DataFrame) -> DataFrame:
    """Return the active user sessions and their wait events at each poll, longest wait first."""
    report_df = deduplicate_samples(
        samples_df.filter(is_waiting_user()),
        "serial_no",
        "username",
        "status",
        "program",
        "module",
        "event",
        "wait_class",
        "seconds_in_wait",
        "sql_id",
    )
    return report_df.orderBy(*POLL_KEY, F.desc_nulls_first("seconds_in_wait"), "sid")


def blocking_pairs(
    samples_df: DataFrame, cursors_df: DataFrame, one_cursor: bool = False
) -> DataFrame:
    """Join each waiter to its direct blocker and the blocker's SQL text, longest wait first within each poll.

    A statement with multiple child cursors produces one row per cursor; ``one_cursor`` keeps only the first.
    Waiters whose blocker is missing from the poll are dropped.
    """
    waiters_df = deduplicate_samples(
        samples_df.filter(is_blocked()),
        "username",
        "event",
        "seconds_in_wait",
        "blocking_session",
    )
    waiters_df = waiters_df.toDF(
        *POLL_KEY,
        "waiting_sid",
        "waiting_user",
        "wait_event",
        "wait_seconds",
        "blocking_sid",
    )
    blockers_df = deduplicate_samples(samples_df, "username", "status", "sql_id")
    blockers_df = blockers_df.toDF(
        *POLL_KEY, "blocking_sid", "blocking_user", "blocking_status", "sql_id"
    )
    sql_text_df = cursors_df.select(
        *STATEMENT_KEY, "child_number", F.col("sql_text").alias("blocking_sql")
    )
    if one_cursor:
        sql_text_df = first_per_group(sql_text_df, STATEMENT_KEY, ["child_number"])

    pairs_df = waiters_df.join(blockers_df, [*POLL_KEY, "blocking_sid"]).join(
        sql_text_df, STATEMENT_KEY, "left"
    )
    report_df = pairs_df.select(
        *POLL_KEY,
        "blocking_sid",
        "blocking_user",
        "blocking_status",
        "waiting_sid",
        "waiting_user",
        "wait_event",
        "wait_seconds",
        "child_number",
        "blocking_sql",
    )
    return report_df.orderBy(
        *POLL_KEY, F.desc_nulls_first("wait_seconds"), "waiting_sid", "child_number"
    )


def blocking_roots(
    samples_df: DataFrame, gather_limit: int = MAX_COLLECTED_NODES
) -> DataFrame:
    """Resolve the root blocker of each blocked sample.

    ``outcome`` is ``ROOT`` if the chain ends at an unblocked session, ``MISSING`` if it ends at a sid absent from the
    poll, and ``CYCLE`` if it leads into a cycle. ``root_waiters`` counts all sessions with the same root blocker.
    """
    chains_df = _resolve_blocker_chains(samples_df, "serial_no", gather_limit)
    is_acyclic = ~F.col("in_ring")
    outcome = (
        F.when(~is_acyclic, "CYCLE")
        .when(F.col("root_value").isNull(), "MISSING")
        .otherwise("ROOT")
    )
    return chains_df.select(
        *POLL_KEY,
        F.col("node").alias("sid"),
        outcome.alias("outcome"),
        F.when(is_acyclic, F.col("reached")).alias("root_sid"),
        F.col("root_value").alias("root_serial_no"),
        F.when(is_acyclic, F.col("depth")).alias("depth"),
        F.when(is_acyclic, F.col("followers")).alias("root_waiters"),
    )


def worst_blockers(roots_df: DataFrame, k: int = 10) -> DataFrame:
    """Return each instance's top ``k`` root blockers by the number of samples blocked, directly or transitively.

    ``roots_df`` is the output of ``blocking_roots``. ``kill_statement`` is only text for an administrator to review.
    It includes the serial number so that it cannot kill a later session that reuses the sid.
    """
    blocker_stats_df = (
        roots_df.filter(F.col("outcome") == "ROOT")
        .groupBy("instance_id", "root_sid", "root_serial_no")
        .agg(
            F.count("*").alias("blocked_samples"),
            F.max("root_waiters").alias("most_waiters"),
            F.max("depth").alias("longest_chain"),
            F.min("sampled_at").alias("first_seen"),
            F.max("sampled_at").alias("last_seen"),
        )
    )
    kill_statement = F.format_string(
        _KILL_STATEMENT_TEMPLATE, "root_sid", "root_serial_no"
    )
    ranked_df = top_per_group(
        blocker_stats_df,
        ["instance_id"],
        [F.desc("blocked_samples"), "root_sid", "root_serial_no"],
        k,
    )
    return ranked_df.select(
        "instance_id",
        RANK,
        *blocker_stats_df.drop("instance_id").columns,
        kill_statement.alias("kill_statement"),
    )


def deadlock_cycles(
    samples_df: DataFrame, gather_limit: int = MAX_COLLECTED_NODES
) -> DataFrame:
    """Return each deadlock cycle with the number of sessions outside the cycle that it blocks.

    ``members`` lists the cycle in wait-for order, starting from its smallest sid, e.g. ``3>9>5``.
    """
    cyclic_chains_df = _resolve_blocker_chains(
        samples_df, "seconds_in_wait", gather_limit
    ).filter("in_ring")
    reached_nodes_df = cyclic_chains_df.select(
        *POLL_KEY, F.col("reached").alias("node"), "followers"
    ).distinct()
    members_df = cyclic_chains_df.drop("followers").join(
        reached_nodes_df, [*POLL_KEY, "node"]
    )
    # Wait-for order is the smallest sid first, then the other members by descending distance back to it.
    sort_key = F.struct(
        (F.col("to_least") > 0).alias("follows"),
        (-F.col("to_least")).alias("order"),
        "node",
    )
    ordered_sids = F.sort_array(F.collect_list(sort_key))["node"].cast("array<string>")
    return members_df.groupBy(*POLL_KEY, F.col("least").alias("least_sid")).agg(
        F.count("*").alias("cycle_length"),
        F.array_join(ordered_sids, ">").alias("members"),
        (F.sum("followers") - F.count("*")).alias("stuck_behind"),
        F.max("value").alias("longest_wait_seconds"),
    )


def _resolve_blocker_chains(
    samples_df: DataFrame, value_column: str, gather_limit: int
) -> DataFrame:
    nodes_df = samples_df.select(
        *POLL_KEY, "sid", "blocking_session", value_column
    ).toDF(*POLL_KEY, "node", "pointer", "value")
    return resolve_pointer_chains(nodes_df, POLL_KEY, gather_limit)
