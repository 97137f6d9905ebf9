"""CLI entry point. Run ``python -m logtally`` or pass this file to spark-submit."""

from logtally.cli import main

if __name__ == "__main__":
    main()
