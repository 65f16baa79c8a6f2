"""``python -m barsieve.llm JOB DATA`` runs one of the corpus jobs."""

from barsieve.catalog import discover_jobs
from barsieve.cli import main
from barsieve.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
