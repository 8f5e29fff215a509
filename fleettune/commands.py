"""Registry of the reports, jobs and streaming queries that can be run by name on a directory of tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleettune.company import queries as company
from fleettune.indexes import queries as indexes
from fleettune.jobs import (
    company_reports,
    gather_stale,
    index_build,
    index_monitoring,
    index_strategy,
    index_upkeep,
    layout_maintenance,
    partition_maintenance,
    plan_review,
    slow_log_review,
    statistics_maintenance,
    table_reindex,
    vacuum_analyze,
    wait_analysis,
)
from fleettune.layouts import queries as layouts
from fleettune.plans import queries as plans
from fleettune.profiling import queries as profiling
from fleettune.sources import queries as sources
from fleettune.space import queries as space
from fleettune.statements import queries as statements
from fleettune.streaming import queries as streaming
from fleettune.waits import queries as waits

Command = Callable[..., DataFrame]

_COMMAND_MODULES = (
    sources,
    wait_analysis,
    index_monitoring,
    index_strategy,
    plan_review,
    slow_log_review,
    index_build,
    index_upkeep,
    table_reindex,
    layout_maintenance,
    partition_maintenance,
    statistics_maintenance,
    gather_stale,
    vacuum_analyze,
    company_reports,
    waits,
    statements,
    plans,
    indexes,
    space,
    layouts,
    profiling,
    streaming,
    company,
)


def discover_commands() -> dict[str, Command]:
    """Return the command modules' public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _COMMAND_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def writes_output(command: Command) -> bool:
    """Return whether the command writes to an ``output_dir``."""
    return "output_dir" in inspect.signature(command).parameters
