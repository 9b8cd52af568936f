"""Run a corpus report from the command line: ``python -m baleyard.llm <report> <data_dir>``."""

from baleyard.cli import main
from baleyard.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
