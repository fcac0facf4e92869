"""CLI for the corpus jobs: ``python -m adcadence.llm JOB DATA_DIR [options]``."""

import sys

from adcadence.catalog import discover_jobs
from adcadence.cli import main
from adcadence.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
