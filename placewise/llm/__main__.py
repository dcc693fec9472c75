"""Run a corpus job: ``python -m placewise.llm JOB DATA_DIR``."""

from placewise.catalog import discover_jobs
from placewise.cli import main
from placewise.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
