"""CLI entry point for ``python -m pactline`` and ``spark-submit``."""

from pactline.cli import main

raise SystemExit(main())
