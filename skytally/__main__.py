"""CLI entry point for `python -m skytally` and `spark-submit`."""

import sys

from skytally.cli import main

if __name__ == "__main__":
    sys.exit(main())
