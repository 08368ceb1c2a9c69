"""CLI entry point for ``python -m callsheet`` and ``spark-submit``."""

import sys

from callsheet.command_line import main

if __name__ == "__main__":
    sys.exit(main())
