"""Review the execution plans of each server's most expensive statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleettune.operators.ranking import RANK
from fleettune.plans.checklist import plan_step_listing, step_counts
from fleettune.sources.schemas import CURSOR_KEY, STATEMENT_KEY
from fleettune.sources.store import Store
from fleettune.sources.tables import read_table
from fleettune.statements.cache import expensive_statements

FINDINGS_TABLE = "plan_findings"

_REPORTED_COUNTS = (
    "step_count",
    "full_scans",
    "cartesian_joins",
    "sorts",
    "misestimates",
)


def plan_review_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Write each server's ``k`` most expensive statements and their first plans, and return issue counts per plan."""
    cursors = read_table(spark, data_dir, "sql_cursors")
    first_plans = cursors.filter(F.col("child_number") == 0).select(
        *CURSOR_KEY, "plan_steps"
    )

    with Store(spark, output_dir).publish() as draft:
        draft.replace("expensive_statements", expensive_statements(cursors, k))
        statement_plans = draft.read("expensive_statements").join(
            first_plans, STATEMENT_KEY, "left"
        )
        findings = statement_plans.withColumns(step_counts()).select(
            "instance_id",
            RANK,
            "sql_id",
            "executions",
            "avg_elapsed_secs",
            *_REPORTED_COUNTS
        )
        draft.replace_all(
            {"plan_steps": plan_step_listing(statement_plans), FINDINGS_TABLE: findings}
        )
    return draft.read(FINDINGS_TABLE)
