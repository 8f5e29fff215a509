"""Select the indexes to drop and create on each server.

Gains and costs are in optimizer cost units, accumulated since server startup.

An index is dropped if it enforces no constraint and is either covered by another index, or has no reads and matches no
suggestion with a positive net gain. The freed space, plus a fraction of the server's data size, is the budget for new
indexes. Candidates come from the server's own suggestions, with covered candidates merged into their covering index.
They are selected with a greedy knapsack algorithm: by descending net gain per byte, skipping any that no longer fit.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleettune.concurrency import run_concurrently
from fleettune.functions.numeric import zero_if_null
from fleettune.functions.sql_text import strip_literals_and_comments
from fleettune.functions.text import ascii_upper
from fleettune.indexes.catalog import (
    enforces_constraint,
    is_valid,
    key_list,
    key_prefixes,
)
from fleettune.indexes.missing import (
    create_index_statement,
    full_scan_filter_columns,
    read_index_suggestions,
)
from fleettune.indexes.redundant import find_min_covering_ids, redundant_indexes
from fleettune.indexes.unused import usage_totals
from fleettune.operators.bags import union_all
from fleettune.operators.joins import hint_shuffle_join, skew_aware_join
from fleettune.operators.ordered import with_preceding_aggregates
from fleettune.operators.ranking import first_per_group
from fleettune.sources.exports import ViewReader
from fleettune.sources.schemas import INDEX_KEY, TABLE_COLUMN_KEY, TABLE_KEY
from fleettune.sources.scratch import Stage, materialize, staging

_CANDIDATE_KEY = [*TABLE_KEY, "key_ids"]
_BRACKETED_NAME = r"\[((?:[^\]]++|\]\])*+)\]"


@dataclass(frozen=True)
class CostModel:
    """Cost parameters for reads, writes and storage."""

    # Cost of maintaining one index for one write to its table.
    write_cost: float = 0.05
    # Cost of one disk read during a full scan.
    disk_read_cost: float = 0.001
    # Index entry size is a fixed overhead plus each column's average width, which defaults to column_bytes if unknown.
    entry_overhead_bytes: int = 16
    column_bytes: int = 12
    # New indexes may use the space freed by drops, plus this fraction of the server's table data size.
    growth_share: float = 0.1


def select_indexes(
    indexes: DataFrame,
    tables: DataFrame,
    read_view: ViewReader,
    cursors: DataFrame,
    column_types: DataFrame,
    model: CostModel,
) -> DataFrame:
    """Return one row per ``DROP``, ``CREATE``, ``KEEP`` or ``REPLACE`` action, with its reason, impact and DDL.

    ``KEEP`` marks an unused index that is retained because the server suggests its keys. If such an index is invalid,
    the action is to ``REPLACE`` it with a new index on the same keys. The views must contain one capture per server.

    ``read_gain`` is the read cost saved. ``write_cost`` and ``size_bytes`` are deltas, so they are
    negative for a drop. ``net_gain`` is the read gain minus the write cost.
    """
    activity, redundant = run_concurrently(
        indexes.sparkSession,
        [
            partial(materialize, _with_activity(indexes, read_view("index_usage"))),
            partial(redundant_indexes, indexes),
        ],
    )
    drop_candidates = materialize(_plan_drops(activity, redundant, model))
    retained_indexes = activity.filter("is_valid").join(
        hint_shuffle_join(drop_candidates), INDEX_KEY, "left_anti"
    )
    suggestions = _find_uncovered_suggestions(
        read_index_suggestions(read_view, best=1), retained_indexes, tables
    )
    scans = full_scan_filter_columns(
        cursors.withColumn("sql_text", strip_literals_and_comments("sql_text")), tables
    )

    unused_prefixes = drop_candidates.filter(
        "is_valid AND reason = 'unused'"
    ).withColumn("key_ids", F.explode(key_prefixes("key_ids")))
    index_by_prefix = unused_prefixes.groupBy(*_CANDIDATE_KEY).agg(
        F.min("index_id").alias("index_id")
    )
    beneficial = _filter_by_net_benefit(
        suggestions, activity, scans, column_types, model
    )
    candidates = materialize(
        beneficial.join(hint_shuffle_join(index_by_prefix), _CANDIDATE_KEY, "left")
    )
    keeps = _plan_keeps(
        candidates.filter(F.col("index_id").isNotNull()), drop_candidates
    )
    drops = drop_candidates.join(hint_shuffle_join(keeps), INDEX_KEY, "left_anti")
    creates = _creates(
        candidates.filter(F.col("index_id").isNull()),
        _compute_space_budgets(drops, tables, model),
    )
    return union_all([keeps, _merge_replacements(drops, creates)]).select(
        *TABLE_KEY,
        "table_name",
        "action",
        "reason",
        "index_id",
        "index_handle",
        "read_gain",
        "write_cost",
        (F.col("read_gain") - F.col("write_cost")).alias("net_gain"),
        "size_bytes",
        "ddl",
        "key_ids",
        "column_ids",
    )


def _with_activity(indexes: DataFrame, usage: DataFrame) -> DataFrame:
    """Return each index with its maximum ``reads`` and ``writes`` across all usage counters, or null if unknown."""
    flagged_as_used = F.when(F.col("object_usage.used") == "YES", 1)
    return indexes.join(
        hint_shuffle_join(usage_totals(usage)), INDEX_KEY, "left"
    ).select(
        *INDEX_KEY,
        "schema_name",
        "table_name",
        "index_name",
        "size_bytes",
        key_list()["column_id"].alias("key_ids"),
        is_valid().alias("is_valid"),
        (enforces_constraint() | F.col("index_type").isin("HEAP", "CLUSTERED")).alias(
            "must_stay"
        ),
        F.greatest("reads", "idx_scan", "index_io.count_read", flagged_as_used).alias(
            "reads"
        ),
        F.greatest("updates", "index_io.count_write").alias("writes"),
    )


def _plan_drops(
    activity: DataFrame, redundant: DataFrame, model: CostModel
) -> DataFrame:
    # A covering index takes over the reads of the index it covers, so it must not be dropped as unused.
    coverage_flags = F.array(
        F.struct("index_id", F.lit(True).alias("is_covered")),
        F.struct(
            F.col("covered_by_index_id").alias("index_id"),
            F.lit(False).alias("is_covered"),
        ),
    )
    flags_by_index = redundant.select(*TABLE_KEY, F.inline(coverage_flags)).groupBy(
        *INDEX_KEY
    )
    is_covered = F.col("is_covered")
    reason = F.when(is_covered, "redundant").when(
        is_covered.isNull() & (F.col("reads") == 0), "unused"
    )
    return (
        activity.filter(~F.col("must_stay") & F.col("index_name").isNotNull())
        .join(
            hint_shuffle_join(
                flags_by_index.agg(F.bool_or("is_covered").alias("is_covered"))
            ),
            INDEX_KEY,
            "left",
        )
        .filter(reason.isNotNull())
        .select(
            *INDEX_KEY,
            "table_name",
            "key_ids",
            "is_valid",
            F.lit("DROP").alias("action"),
            reason.alias("reason"),
            F.lit(0.0).alias("read_gain"),
            (-zero_if_null("writes") * model.write_cost).alias("write_cost"),
            (-zero_if_null("size_bytes")).alias("size_bytes"),
            F.format_string(
                "DROP INDEX %s ON %s.%s",
                _quote_identifier("index_name"),
                _quote_identifier("schema_name"),
                _quote_identifier("table_name"),
            ).alias("ddl"),
        )
    )


def _find_uncovered_suggestions(
    suggestions: DataFrame, retained_indexes: DataFrame, tables: DataFrame
) -> DataFrame:
    """Return the best suggestion per key list whose columns all exist and are not a prefix of a retained index."""
    key_ids = _resolve_column_ids(
        F.concat_ws(",", "equality_columns", "inequality_columns")
    )
    resolved = suggestions.join(hint_shuffle_join(tables), TABLE_KEY).withColumn(
        "key_ids", key_ids
    )
    valid_suggestions = resolved.filter(
        (F.size("key_ids") > 0) & F.forall("key_ids", F.isnotnull)
    )
    prefixes = retained_indexes.select(
        *TABLE_KEY, F.explode(key_prefixes("key_ids")).alias("key_ids")
    ).distinct()
    best = first_per_group(
        valid_suggestions,
        prefixes.columns,
        [F.desc("improvement_measure"), "index_handle", "stats_id"],
    )
    return best.join(hint_shuffle_join(prefixes), prefixes.columns, "left_anti")


def _filter_by_net_benefit(
    suggestions: DataFrame,
    activity: DataFrame,
    scans: DataFrame,
    column_types: DataFrame,
    model: CostModel,
) -> DataFrame:
    """Estimate each suggestion's read gain, write cost and size, and keep those with a positive net gain."""
    table_writes = activity.groupBy(*TABLE_KEY).agg(F.max("writes").alias("writes"))
    included_ids = F.array_compact(
        F.coalesce(_resolve_column_ids(F.col("included_columns")), F.array())
    )
    suggestions = materialize(
        suggestions.withColumn(
            "column_ids", F.sort_array(F.array_union("key_ids", included_ids))
        ).drop("table_columns")
    )
    columns = suggestions.select(
        *_CANDIDATE_KEY, F.explode("column_ids").alias("column_id")
    ).join(hint_shuffle_join(column_types), TABLE_COLUMN_KEY, "left")
    widths = columns.groupBy(*_CANDIDATE_KEY).agg(
        F.sum(F.coalesce("avg_width", F.lit(model.column_bytes))).alias("width")
    )
    enriched = (
        skew_aware_join(
            suggestions.join(hint_shuffle_join(widths), _CANDIDATE_KEY),
            hint_shuffle_join(table_writes),
            TABLE_KEY,
            "left",
        )
        .withColumn("column_id", F.get("key_ids", 0))
        .join(
            hint_shuffle_join(scans.select(*TABLE_KEY, "column_id", "disk_reads")),
            [*TABLE_KEY, "column_id"],
            "left",
        )
    )

    # The suggestion and the cached full scans describe the same reads, so use the larger estimate.
    usage_count = zero_if_null("user_seeks").cast("double") + zero_if_null("user_scans")
    read_cost = F.greatest(
        F.col("avg_total_user_cost") * usage_count,
        F.col("disk_reads") * model.disk_read_cost,
    )
    entry_bytes = model.entry_overhead_bytes + F.col("width")
    estimates = enriched.select(
        *_CANDIDATE_KEY,
        "column_ids",
        "table_name",
        F.lit("CREATE").alias("action"),
        F.when(F.col("disk_reads").isNull(), "suggested")
        .otherwise("suggested and seen in full scans")
        .alias("reason"),
        "index_handle",
        (read_cost * F.col("avg_user_impact") / 100).alias("read_gain"),
        (zero_if_null("writes") * model.write_cost).alias("write_cost"),
        F.coalesce(F.col("num_rows") * entry_bytes, "data_length").alias("size_bytes"),
        create_index_statement().alias("ddl"),
    )
    return estimates.filter(
        (F.col("read_gain") > F.col("write_cost")) & (F.col("size_bytes") > 0)
    )


def _plan_keeps(
    matched_suggestions: DataFrame, drop_candidates: DataFrame
) -> DataFrame:
    gains = matched_suggestions.groupBy(*INDEX_KEY).agg(
        F.sum("read_gain").alias("read_gain"),
        F.min("index_handle").alias("index_handle"),
    )
    literals = {
        "action": "KEEP",
        "reason": "unused, but suggested",
        "write_cost": 0.0,
        "size_bytes": 0,
    }
    retained_indexes = drop_candidates.select(*INDEX_KEY, "table_name", "key_ids").join(
        hint_shuffle_join(gains), INDEX_KEY
    )
    return retained_indexes.withColumns(
        {name: F.lit(value) for name, value in literals.items()}
    )


def _merge_replacements(drops: DataFrame, creates: DataFrame) -> DataFrame:
    """Union the drops and creates, merging a drop and a create on the same keys into one ``REPLACE`` action."""
    old_index = F.min(F.struct("index_id", "write_cost", "size_bytes", "ddl")).alias(
        "old"
    )
    replacements = creates.join(
        hint_shuffle_join(drops.groupBy(*_CANDIDATE_KEY).agg(old_index)), _CANDIDATE_KEY
    ).withColumns(
        {
            "action": F.lit("REPLACE"),
            "index_id": F.col("old.index_id"),
            "write_cost": F.col("write_cost") + F.col("old.write_cost"),
            "size_bytes": F.col("size_bytes") + F.col("old.size_bytes"),
            "ddl": F.concat("old.ddl", F.lit("; "), "ddl"),
        }
    )
    matched = hint_shuffle_join(replacements)
    unmatched = [
        drops.join(matched, INDEX_KEY, "left_anti"),
        creates.join(matched, _CANDIDATE_KEY, "left_anti"),
    ]
    return union_all([*unmatched, replacements])


def _compute_space_budgets(
    drops: DataFrame, tables: DataFrame, model: CostModel
) -> DataFrame:
    budget_components = [
        tables.select(
            "instance_id",
            F.floor(F.col("data_length") * model.growth_share).alias("room"),
        ),
        drops.select("instance_id", (-F.col("size_bytes")).alias("room")),
    ]
    return materialize(
        union_all(budget_components)
        .groupBy("instance_id")
        .agg(F.sum("room").alias("room"))
    )


def _creates(candidates: DataFrame, budgets: DataFrame) -> DataFrame:
    """Select the candidates to create. None covers another, and each excluded one is covered or exceeds the budget.

    A covered candidate adds its gain to its covering index. If that index is rejected, the candidate is reconsidered.
    """
    with staging(candidates.sparkSession) as stage:
        selected = candidates.limit(0)
        while not (
            eligible := stage(_filter_within_budget(candidates, budgets, selected))
        ).isEmpty():
            # With this sort key, the minimum covering index is the widest, so it is not itself covered.
            sort_key = F.struct(
                -F.size("column_ids"), -F.size("key_ids"), "key_ids"
            ).alias("shape_id")
            definitions = eligible.select(
                *TABLE_KEY,
                F.col("key_ids").alias("keys"),
                F.col("column_ids").alias("columns"),
                sort_key,
            )
            covering_keys = find_min_covering_ids(definitions).select(
                *TABLE_KEY, "shape_id.key_ids", F.col("cover_id.key_ids").alias("cover")
            )
            covered = stage(
                eligible.drop("room").join(
                    hint_shuffle_join(covering_keys), _CANDIDATE_KEY
                )
            )
            by_covering_key = covered.withColumnRenamed(
                "key_ids", "own_keys"
            ).withColumnRenamed("cover", "key_ids")

            covered_gains = by_covering_key.groupBy(*_CANDIDATE_KEY).agg(
                F.sum("read_gain").alias("folded")
            )
            queue = eligible.join(
                hint_shuffle_join(covered), _CANDIDATE_KEY, "left_anti"
            )
            queue = queue.join(hint_shuffle_join(covered_gains), _CANDIDATE_KEY, "left")
            queue = queue.withColumn(
                "read_gain", F.col("read_gain") + zero_if_null("folded")
            ).drop("folded")
            selected = _select_greedily(selected, queue, budgets, stage)
            uncovered = by_covering_key.join(
                hint_shuffle_join(selected), _CANDIDATE_KEY, "left_anti"
            )
            candidates = uncovered.drop("key_ids").withColumnRenamed(
                "own_keys", "key_ids"
            )
        return materialize(selected)


def _select_greedily(
    selected: DataFrame, queue: DataFrame, budgets: DataFrame, stage: Stage
) -> DataFrame:
    """Add queued candidates by descending net gain per byte if they fit their server's remaining budget (``room``).

    Each iteration selects a server's candidates up to the first that does not fit. That candidate and any others that
    exceed the remaining budget are discarded, and the rest are requeued.
    """
    size = F.col("size_bytes")
    sort_keys = [
        ((F.col("read_gain") - F.col("write_cost")) / size).desc(),
        "index_handle",
    ]
    while not queue.isEmpty():
        running_totals = with_preceding_aggregates(
            queue, ["instance_id"], sort_keys, spent=(F.sum, size)
        )
        fits_budget = zero_if_null("spent") + size <= F.col("room")
        selected = selected.unionByName(
            stage(running_totals.filter(fits_budget).drop("spent", "room"))
        )
        queue = stage(
            _filter_within_budget(
                running_totals.filter(~fits_budget).drop("spent", "room"),
                budgets,
                selected,
            )
        )
    return selected


def _filter_within_budget(
    candidates: DataFrame, budgets: DataFrame, selected: DataFrame
) -> DataFrame:
    """Return the candidates that fit their server's budget (``room``) after subtracting the selected indexes."""
    budgets_by_server = budgets.union(
        selected.select("instance_id", -F.col("size_bytes"))
    ).groupBy("instance_id")
    with_budget = skew_aware_join(
        candidates, budgets_by_server.agg(F.sum("room").alias("room")), ["instance_id"]
    )
    return with_budget.filter(F.col("size_bytes") <= F.col("room"))


def _resolve_column_ids(names: Column) -> Column:
    """Resolve a column list such as ``[A], [B]`` to column ids, with null for any name not in the table."""

    def lookup_column_id(name: Column) -> Column:
        unescaped = F.replace(name, F.lit("]]"), F.lit("]"))
        return F.get(
            F.filter(
                "table_columns",
                lambda column: ascii_upper(column.column_name) == unescaped,
            ),
            0,
        ).column_id

    return F.transform(
        F.regexp_extract_all(ascii_upper(names), F.lit(_BRACKETED_NAME), 1),
        lookup_column_id,
    )


def _quote_identifier(name: str) -> Column:
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))
