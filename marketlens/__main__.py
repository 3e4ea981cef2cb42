"""Run a job from the command line: ``python -m marketlens JOB SOURCE_DIR``."""

import sys

from marketlens.cli import main

sys.exit(main())
