"""Entry point for ``python -m hireloom`` and for ``spark-submit``."""

import sys

from hireloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
