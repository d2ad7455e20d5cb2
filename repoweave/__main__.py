"""Entry point for ``python -m repoweave`` and ``spark-submit``."""

from repoweave.cli import main

if __name__ == "__main__":
    main()
