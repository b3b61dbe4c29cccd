"""Entry point for ``python -m tablemend`` and ``spark-submit``."""

from tablemend.cli import main

if __name__ == "__main__":
    main()
