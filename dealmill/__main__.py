"""Entry point for ``python -m dealmill`` and ``spark-submit``."""

from dealmill.cli import main

if __name__ == "__main__":
    main()
