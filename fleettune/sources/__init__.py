"""Reading the input tables and raw exports, and storing results."""
