"""The command line: ``python -m shoplens.llm <job> --input <folder> [--output <folder>]``."""

from shoplens.catalog import discover_jobs
from shoplens.cli import main
from shoplens.llm import queries

if __name__ == "__main__":
    main(offered=discover_jobs(queries))
