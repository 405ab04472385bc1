"""CLI entry point. Run ``python -m loadloom`` or pass this file to ``spark-submit``."""

from loadloom.cli import main

main()
