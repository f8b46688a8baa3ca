"""Entry point for ``python -m toolscape`` and ``spark-submit``."""

import sys

from toolscape.cli import main

if __name__ == "__main__":
    sys.exit(main())
