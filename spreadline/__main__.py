"""CLI entry point for `python -m spreadline` and `spark-submit`."""

from spreadline.cli import main

if __name__ == "__main__":
    main()
