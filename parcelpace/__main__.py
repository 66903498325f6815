"""CLI entry point for ``python -m parcelpace`` and ``spark-submit``."""

import sys

from parcelpace.cli import main

if __name__ == "__main__":
    sys.exit(main())
