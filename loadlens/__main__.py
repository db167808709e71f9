"""Entry point for ``python -m loadlens`` and ``spark-submit``."""

from loadlens.cli import main

if __name__ == "__main__":
    main()
