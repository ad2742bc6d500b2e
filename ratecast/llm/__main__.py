"""Command-line entry point for corpus jobs: ``python -m ratecast.llm JOB SOURCE [options]``."""

from ratecast.cli import main
from ratecast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
