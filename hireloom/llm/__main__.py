"""Run one corpus operator over a folder of tables: ``python -m hireloom.llm JOB TABLES [options]``."""

import sys

from hireloom.cli import main
from hireloom.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
