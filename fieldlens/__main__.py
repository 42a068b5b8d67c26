"""Command-line entry point: ``python -m fieldlens JOB --data-dir FOLDER``."""

from fieldlens.cli import main

main()
