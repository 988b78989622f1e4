"""Entry point for `python -m claimtide` and for `spark-submit`."""

import sys

from claimtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
