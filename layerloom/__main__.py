"""CLI entry point for ``python -m layerloom`` and ``spark-submit``."""

from layerloom.cli import main

if __name__ == "__main__":
    main()
