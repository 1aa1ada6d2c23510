"""CLI entry point for `python -m linkpace` and spark-submit."""

import sys

from linkpace.cli import main

if __name__ == "__main__":
    sys.exit(main())
