"""Entry point for ``python -m mainbank`` and ``spark-submit``."""

from mainbank.cli import main

if __name__ == "__main__":
    main()
