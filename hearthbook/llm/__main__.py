"""Command-line entry point: `python -m hearthbook.llm <report> <data folder> [options]`."""

import sys

from hearthbook.catalog import get_module_entry_points
from hearthbook.cli import main
from hearthbook.llm import queries

if __name__ == "__main__":
    sys.exit(main(functions=get_module_entry_points(queries)))
