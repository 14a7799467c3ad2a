"""CLI entry point: ``python -m slottrace --help``."""

from slottrace.cli import main

main()
