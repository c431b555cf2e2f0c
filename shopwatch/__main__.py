"""CLI entry point for ``python -m shopwatch`` and ``spark-submit``."""

from shopwatch.cli import main

if __name__ == "__main__":
    main()
