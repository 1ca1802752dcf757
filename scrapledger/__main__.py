"""CLI entry point for ``python -m scrapledger`` and ``spark-submit``."""

import sys

from scrapledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
