"""Entry point for ``python -m beatwatch``."""

from beatwatch.cli import main

if __name__ == "__main__":
    main()
