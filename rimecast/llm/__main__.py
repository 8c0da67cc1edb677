"""Run one corpus job: ``python -m rimecast.llm JOB DATA_DIR``."""

from rimecast.__main__ import main
from rimecast.llm.jobs import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs=CORPUS_JOBS)
