"""Command-line entry point for the corpus jobs: ``python -m tidebook.llm JOB DATA_DIR [options]``."""

from tidebook import llm
from tidebook.catalog import discover_jobs
from tidebook.cli import main

if __name__ == "__main__":
    main(offered=discover_jobs(llm))
