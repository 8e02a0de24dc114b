"""Entry point for running the CLI with ``python -m marketloom`` or spark-submit."""

from marketloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
