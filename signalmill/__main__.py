"""Entry point for ``python -m signalmill`` and for ``spark-submit``."""

from signalmill.cli import main

if __name__ == "__main__":
    main()
