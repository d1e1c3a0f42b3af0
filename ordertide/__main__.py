"""Entry point for ``python -m ordertide`` and ``spark-submit``."""

from ordertide.cli import main

if __name__ == "__main__":
    main()
