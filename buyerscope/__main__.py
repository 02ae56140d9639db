"""Entry point for ``python -m buyerscope`` and ``spark-submit``."""

import sys

from buyerscope.cli import console

if __name__ == "__main__":
    sys.exit(console())
