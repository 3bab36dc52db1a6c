"""Entry point for ``python -m recoup`` and ``spark-submit``."""

from recoup.cli import main

if __name__ == "__main__":
    main()
