"""Entry point for ``python -m basketmill`` and for ``spark-submit``."""

from basketmill.cli import main

if __name__ == "__main__":
    main()
