"""Server wait analysis: wait events over time, waiting and blocked sessions, and file I/O."""
