"""Entry point for `python -m sluicebox` and for `spark-submit`."""

import sys

from sluicebox.cli import main

if __name__ == "__main__":
    sys.exit(main())
