"""Run a ready-made corpus query over a folder of Parquet tables and save its result."""

import argparse
import inspect

from orderlake.llm import queries
from orderlake.session import build_session


def main() -> None:
    available_queries = {
        name: query
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser(prog="orderlake.llm", description=__doc__)
    parser.add_argument("name", choices=available_queries)
    parser.add_argument(
        "--data", required=True, help="folder of the input Parquet tables"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args()
    available_queries[args.name](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
