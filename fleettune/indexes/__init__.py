"""Per-server index reports: inventory, missing indexes, unused indexes and rebuild recommendations.

Suggested SQL statements are returned as output and never executed. This package does not connect to any server.
"""
