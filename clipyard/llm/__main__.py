from clipyard.cli import main
from clipyard.llm.jobs import JOBS

main(more_jobs=JOBS)
