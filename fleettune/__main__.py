"""CLI entry point for ``python -m fleettune`` and ``spark-submit``."""

from fleettune.cli import main

if __name__ == "__main__":
    main()
