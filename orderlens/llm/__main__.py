"""Command-line interface: ``python -m orderlens.llm QUERY DATA_DIR [options]``."""

import sys

from orderlens.cli import main
from orderlens.llm.queries import QUERIES

if __name__ == "__main__":
    sys.exit(main(jobs={query.__name__: query for query in QUERIES}))
