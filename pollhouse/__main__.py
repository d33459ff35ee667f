"""CLI entry point for ``python -m pollhouse`` and ``spark-submit pollhouse/__main__.py``."""

import sys

from pollhouse.cli import main

sys.exit(main())
