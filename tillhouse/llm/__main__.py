"""CLI entry point for the corpus reports: ``python -m tillhouse.llm``."""

from tillhouse.cli import main
from tillhouse.jobs import discover_jobs
from tillhouse.llm import reports

main(jobs=discover_jobs(reports))
