"""Apply one corpus operator to a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from callstrata.llm.queries import QUERIES
from callstrata.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m callstrata.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24} {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
