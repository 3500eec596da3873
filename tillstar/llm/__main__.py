"""CLI entry point: ``python -m tillstar.llm <command> ...`` runs a query on a corpus directory."""

from tillstar.cli import main
from tillstar.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
