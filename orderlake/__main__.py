"""Run a job with ``python -m orderlake <command>``, or pass this file to ``spark-submit``."""

import sys

from orderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
