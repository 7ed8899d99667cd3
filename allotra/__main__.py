"""Entry point for ``python -m allotra`` and ``spark-submit``."""

from allotra.cli import main

if __name__ == "__main__":
    main()
