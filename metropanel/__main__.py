"""CLI entry point for ``python -m metropanel`` and ``spark-submit``."""

import sys

from metropanel.cli import main

if __name__ == "__main__":
    sys.exit(main())
