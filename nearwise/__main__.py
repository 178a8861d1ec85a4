"""Run a job: ``python -m nearwise JOB --input FOLDER --output FOLDER``."""

from nearwise.cli import main

if __name__ == "__main__":
    main()
