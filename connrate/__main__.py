"""Entry point for ``python -m connrate``."""

from connrate.cli import main

if __name__ == "__main__":
    main()
