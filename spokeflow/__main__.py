"""Entry point for `python -m spokeflow`."""

from spokeflow.cli import main

main()
