"""Run one corpus report from the command line: ``python -m flockroll.llm JOB DATA_DIR [--save FOLDER]``."""

from flockroll.__main__ import main
from flockroll.jobs import discover_jobs
from flockroll.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
