"""Command-line entry point for the corpus queries: ``python -m logtally.llm QUERY DATA_DIR``."""

from logtally.llm.cli import main

if __name__ == "__main__":
    main()
