"""Entry point for `python -m wattwake` and for spark-submit."""

import sys

from wattwake.cli import main

if __name__ == "__main__":
    sys.exit(main())
