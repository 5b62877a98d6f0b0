"""Run one of the corpus jobs from the command line: `python -m varve.llm --help`."""

import sys

from varve.cli import main
from varve.llm import queries

if __name__ == "__main__":
    sys.exit(main(modules=[queries]))
