"""Analysis of the execution plans that the servers exported with their cached statements."""
