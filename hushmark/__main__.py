"""CLI entry point for ``python -m hushmark`` and ``spark-submit``."""

import sys

from hushmark.cli import main

sys.exit(main())
