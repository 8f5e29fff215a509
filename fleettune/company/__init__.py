"""Recurring reports on a company's employees and orders, and equivalence audits of their optimized rewrites."""
