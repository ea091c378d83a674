"""Command-line entry point for the corpus jobs: ``python -m millrace.llm JOB DATA``."""

import sys

from millrace import cli
from millrace.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.get_module_jobs(jobs)))
