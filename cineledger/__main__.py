"""Entry point for ``python -m cineledger`` and ``spark-submit``."""

import sys

from cineledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
