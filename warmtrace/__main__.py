"""Entry point for running jobs with ``python -m warmtrace`` or ``spark-submit``."""

import sys

from warmtrace.cli import main

sys.exit(main())
