"""``python -m crashsift.llm JOB DATA_DIR [OUTPUT_DIR]``"""

import sys

from crashsift.catalog import discover_jobs
from crashsift.cli import main
from crashsift.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=discover_jobs(jobs)))
