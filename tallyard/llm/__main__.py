"""Run a corpus job from the command line: `python -m tallyard.llm JOB DATA_DIR`."""

from tallyard.__main__ import main
from tallyard.llm import jobs
from tallyard.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
