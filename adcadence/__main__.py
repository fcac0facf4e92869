"""Entry point for ``python -m adcadence`` and ``spark-submit``."""

import sys

from adcadence.cli import main

if __name__ == "__main__":
    sys.exit(main())
