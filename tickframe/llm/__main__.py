"""Run a predefined corpus plan: ``python -m tickframe.llm <plan> <data_dir> <result>``."""

import argparse
from collections.abc import Sequence

from tickframe.llm.plans import PLANS
from tickframe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected plan and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser(
        prog="tickframe.llm", description="Prepare a text corpus."
    )
    parser.add_argument(
        "--master", help="Spark master; by default left to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument("result", help="a folder that does not exist yet")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    args.plan(build_session(args.master), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
