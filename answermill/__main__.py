"""Entry point for `python -m answermill` and `spark-submit`."""

from answermill.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
