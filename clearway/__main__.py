"""CLI entry point for ``python -m clearway`` and ``spark-submit``."""

from clearway.cli import main

if __name__ == "__main__":
    main()
