"""CLI entry point. Run with `python -m logfold`, or pass this file to spark-submit."""

from logfold.cli import main

if __name__ == "__main__":
    main()
