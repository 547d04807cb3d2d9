"""Entry point for ``python -m hazecast`` and for ``spark-submit``."""

from hazecast.cli import main

if __name__ == "__main__":
    main()
