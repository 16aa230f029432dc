"""Training data CLI. Run ``python -m linemill.llm`` or pass this file to ``spark-submit``."""

import sys

from linemill.cli import main
from linemill.llm import commands

if __name__ == "__main__":
    sys.exit(main(groups=[commands]))
