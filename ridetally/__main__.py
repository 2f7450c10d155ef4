"""Entry point for `python -m ridetally` and `spark-submit`."""

import sys

from ridetally.cli import main

sys.exit(main())
