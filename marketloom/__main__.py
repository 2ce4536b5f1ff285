"""CLI entry point for ``python -m marketloom`` and ``spark-submit``."""

import sys

from marketloom.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
