"""CLI entry point. Run ``python -m linemill`` or pass this file to ``spark-submit``."""

import sys

from linemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
