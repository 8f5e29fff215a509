"""Disk space reports: table sizes, tablespace usage and capacity forecasts."""
