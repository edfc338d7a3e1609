"""Command-line entry point for the corpus queries: ``python -m keyloom.llm``."""

import keyloom.llm
from keyloom.cli import main

if __name__ == "__main__":
    main(package=keyloom.llm)
