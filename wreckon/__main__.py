"""Entry point for ``python -m wreckon`` and ``spark-submit``."""

import sys

from wreckon.cli import main

if __name__ == "__main__":
    sys.exit(main())
