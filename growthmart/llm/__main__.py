"""Command-line entry point for the corpus jobs: ``python -m growthmart.llm JOB DATA_DIR [options]``."""

from growthmart import cli
from growthmart.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
