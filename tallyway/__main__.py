"""Entry point for `python -m tallyway` and for spark-submit."""

from tallyway.cli import main

if __name__ == "__main__":
    main()
