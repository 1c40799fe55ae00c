"""Run a corpus job on the documents in a directory."""

import argparse
from collections.abc import Sequence

from fxledger.llm.jobs import JOBS
from fxledger.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fxledger.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir",
        help="folder that holds documents.parquet, and labels.parquet for the classifiers",
    )
    parser.add_argument("result", help="new folder for the result as Parquet")
    parser.add_argument("--master", help="Spark master, unless the launcher sets one")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
