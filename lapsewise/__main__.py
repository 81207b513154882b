"""CLI entry point for ``python -m lapsewise`` and ``spark-submit lapsewise/__main__.py``."""

from lapsewise.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
