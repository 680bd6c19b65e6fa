"""CLI entry point for ``python -m crashsift`` and ``spark-submit``."""

import sys

from crashsift.cli import main

if __name__ == "__main__":
    sys.exit(main())
