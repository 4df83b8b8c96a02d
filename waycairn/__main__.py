"""CLI entry point for ``python -m waycairn`` and ``spark-submit``."""

from waycairn.cli import main

if __name__ == "__main__":
    main()
