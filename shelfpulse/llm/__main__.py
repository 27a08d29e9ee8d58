"""Run a corpus job from the command line: ``python -m shelfpulse.llm JOB DATA_DIR``."""

from shelfpulse.cli import main
from shelfpulse.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
