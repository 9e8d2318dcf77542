"""CLI entry point. Run with ``python -m linemill``, or pass this file to ``spark-submit``."""

import sys

from linemill.cli import main

sys.exit(main())
