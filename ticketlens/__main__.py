"""Entry point for ``python -m ticketlens`` and ``spark-submit``."""

import sys

from ticketlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
