"""Command-line entry: ``python -m termgraph <job> [options]``.

Jobs: ``graph`` (build and write the link graph), ``top-journal`` (rank journals of a saved
graph), ``staged`` (one step of the staged graph build), ``sales`` (sales reports). Each takes
``--help``.
"""

from __future__ import annotations

import sys

from termgraph.plans import graph, journals, sales, staged

JOBS = {"graph": graph.main, "top-journal": journals.main, "staged": staged.main, "sales": sales.main}


def main(argv: list[str] | None = None) -> int:
    args = sys.argv[1:] if argv is None else argv
    if not args or args[0] not in JOBS:
        print(__doc__.strip())
        return 2
    return JOBS[args[0]](args[1:])


if __name__ == "__main__":
    sys.exit(main())
