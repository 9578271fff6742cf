"""Entry point for `python -m stockflow`."""

import sys

from stockflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
