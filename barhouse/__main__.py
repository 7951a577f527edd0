"""CLI entry point. Run with `python -m barhouse`, or pass this file to spark-submit."""

from barhouse.cli import main

if __name__ == "__main__":
    main()
