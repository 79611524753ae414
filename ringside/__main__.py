"""CLI entry point for `python -m ringside` and `spark-submit ringside/__main__.py`."""

from ringside.cli import main

raise SystemExit(main())
