"""Run one job on the documents of a data folder, and show or save its result."""

import sys

from meterhouse.cli import build_parser, main
from meterhouse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(parser=build_parser([jobs], "meterhouse.llm", __doc__)))
