"""Spark-based performance diagnostics and large-table maintenance for a fleet of database servers.

Each domain has a package of DataFrame transformations. Its ``queries`` module applies them to a
directory of input tables, and ``fleettune.jobs`` composes them into end-to-end jobs.
"""

__version__ = "0.1.0"
