"""Entry point for `python -m brinkwatch` and for spark-submit."""

from brinkwatch.cli import main

main()
