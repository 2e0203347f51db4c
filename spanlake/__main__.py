"""CLI entry point for `python -m spanlake` and `spark-submit`."""

from spanlake.cli import main

if __name__ == "__main__":
    main()
