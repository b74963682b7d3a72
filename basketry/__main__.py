"""Command-line entry point; this file can also be passed to ``spark-submit``."""

from basketry.cli import main

if __name__ == "__main__":
    main()
