"""CLI entry point for the corpus jobs: ``python -m tablemend.llm JOB DATA_DIR [options]``."""

from tablemend.cli import main

if __name__ == "__main__":
    main(packages=["tablemend.llm"])
