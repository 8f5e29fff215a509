"""Reports that identify SQL tuning candidates in the statement log and the servers' statement caches."""
