"""Entry point for ``python -m kerfwise`` and ``spark-submit``."""

from kerfwise.cli import main

if __name__ == "__main__":
    main()
