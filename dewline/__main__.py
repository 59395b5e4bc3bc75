"""CLI entry point for ``python -m dewline`` and spark-submit."""

import sys

from dewline.cli import main

if __name__ == "__main__":
    sys.exit(main())
