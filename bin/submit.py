"""Entry point for ``spark-submit``. Pass any ``beatwatch`` command as the application arguments."""

from beatwatch.cli import main

if __name__ == "__main__":
    main()
