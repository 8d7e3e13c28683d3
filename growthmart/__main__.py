"""Entry point for ``python -m growthmart``. This file can also be passed to ``spark-submit``."""

from growthmart.cli import main

if __name__ == "__main__":
    main()
