"""Entry point for `python -m wiretally` and `spark-submit wiretally/__main__.py`."""

from wiretally.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
