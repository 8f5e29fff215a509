"""End-to-end jobs, each a single call that reads a directory of input tables and writes to an output directory.

A job writes its reports to a ``fleettune.sources.store.Store`` at ``output_dir`` and returns its results. It
never modifies its input and is safe to rerun after any failure.
"""
