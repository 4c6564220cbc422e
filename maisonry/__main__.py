"""Entry point for ``python -m maisonry``."""

from maisonry.cli import main

if __name__ == "__main__":
    main()
