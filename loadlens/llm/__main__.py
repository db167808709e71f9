"""Run a corpus job from the command line: ``python -m loadlens.llm JOB --data FOLDER --output FOLDER``."""

from loadlens.cli import get_module_jobs, main
from loadlens.llm import jobs

if __name__ == "__main__":
    main(known=get_module_jobs(jobs))
