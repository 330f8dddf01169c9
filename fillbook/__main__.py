"""CLI entry point for ``python -m fillbook`` and ``spark-submit``."""

from fillbook.cli import main

if __name__ == "__main__":
    main()
