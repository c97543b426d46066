"""CLI entry point: run ``python -m chipledger`` or pass this file to ``spark-submit``."""

import sys

from chipledger.cli import main

sys.exit(main())
