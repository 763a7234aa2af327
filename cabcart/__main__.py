"""CLI entry point for ``python -m cabcart`` and ``spark-submit``."""

from cabcart.cli import main

if __name__ == "__main__":
    main()
