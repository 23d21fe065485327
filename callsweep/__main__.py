"""Entry point for ``python -m callsweep`` and ``spark-submit``."""

import sys

from callsweep.cli import main

if __name__ == "__main__":
    sys.exit(main())
