"""Entry point for ``python -m ticketlens.llm`` and ``spark-submit``."""

import sys

from ticketlens.cli import main
from ticketlens.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
