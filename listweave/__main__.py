"""Entry point for ``python -m listweave`` and ``spark-submit``."""

from listweave.cli import main

if __name__ == "__main__":
    main()
