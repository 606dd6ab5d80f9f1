"""Entry point for `python -m duetrail` and for `spark-submit`."""

import sys

from duetrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
