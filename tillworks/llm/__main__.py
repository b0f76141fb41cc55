"""The command line for the corpus jobs: ``python -m tillworks.llm list``."""

from tillworks.cli import main
from tillworks.llm import jobs
from tillworks.plans import get_module_jobs

main(areas={"corpus": get_module_jobs(jobs)})
