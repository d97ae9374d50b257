"""Entry point for ``python -m marketmill`` and ``spark-submit``."""

from marketmill.cli import main

if __name__ == "__main__":
    main()
