"""Entry point for `python -m loanmart` and `spark-submit`."""

import sys

from loanmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
