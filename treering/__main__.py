"""CLI entry point for ``python -m treering`` and ``spark-submit``."""

from treering.cli import main

if __name__ == "__main__":
    main()
