"""CLI entry point for ``python -m eventweir``."""

from eventweir.cli import main

if __name__ == "__main__":
    main()
