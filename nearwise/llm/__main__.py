"""``python -m nearwise.llm``: write one of the corpus reports."""

from nearwise.cli import main
from nearwise.jobs import collect_public_functions
from nearwise.llm import reports

if __name__ == "__main__":
    main(jobs=collect_public_functions(reports))
