"""Command-line entry point for the corpus operators: ``python -m eventweir.llm``."""

from eventweir.cli import main
from eventweir.llm.commands import COMMANDS

if __name__ == "__main__":
    main(jobs=COMMANDS)
