"""Run one corpus report from the command line."""

from hazecast.catalog import get_module_jobs
from hazecast.cli import main
from hazecast.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
