"""Entry point for ``python -m callstrata`` and ``spark-submit``."""

from callstrata.cli import main

main()
