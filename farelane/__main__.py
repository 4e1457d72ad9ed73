"""Entry point for ``python -m farelane`` and ``spark-submit``."""

from farelane.cli import main

if __name__ == "__main__":
    main()
