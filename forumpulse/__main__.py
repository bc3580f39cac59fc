"""Entry point for running jobs with ``python -m forumpulse`` or by passing this file to ``spark-submit``."""

from forumpulse.cli.arguments import main

if __name__ == "__main__":
    main()
