"""Entry point for ``python -m playweave`` and for ``spark-submit``."""

from playweave.cli import main

if __name__ == "__main__":
    main()
