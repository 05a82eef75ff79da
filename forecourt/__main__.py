"""Entry point for ``python -m forecourt`` and ``spark-submit``."""

from forecourt.cli.main import main

if __name__ == "__main__":
    main()
