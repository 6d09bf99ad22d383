"""CLI entry point. Run ``python -m reelmill`` or pass this file to ``spark-submit``."""

from reelmill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
