"""Entry point for ``python -m tastemill`` and ``spark-submit``."""

import sys

from tastemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
