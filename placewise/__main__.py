"""CLI entry point for ``python -m placewise``."""

from placewise.cli import main

if __name__ == "__main__":
    main()
