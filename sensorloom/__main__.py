"""CLI entry point. Run `python -m sensorloom` or pass this file to `spark-submit`."""

import sys

from sensorloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
