"""Runs a corpus job: ``python -m playweave.llm JOB --data-dir FOLDER``."""

from playweave.cli import discover_jobs, main
from playweave.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
