"""CLI entry point: run ``python -m starload`` or pass this file to spark-submit."""

from starload.cli import main

if __name__ == "__main__":
    main()
