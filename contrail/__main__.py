"""CLI entry point for `python -m contrail`, also usable as the spark-submit application file."""

import sys

from contrail.cli import main

sys.exit(main())
