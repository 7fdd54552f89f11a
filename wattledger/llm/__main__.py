"""Run one of the corpus queries: ``python -m wattledger.llm QUERY --tables IN --output OUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from wattledger.llm import plans
from wattledger.session import build_session

_PLANS = (
    plans.line_field_quality,
    plans.likelihood_ratio_rules,
    plans.counterfactual_toxicity,
    plans.simhash_groups,
    plans.recursive_bpe_round_trip,
    plans.orc_token_files,
    plans.sum_of_squares_packing,
    plans.interleaved_shards,
    plans.voronoi_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` (default: the command line) and write it as Parquet."""
    parser = ArgumentParser(
        prog="wattledger.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for plan in _PLANS:
        command = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        command.set_defaults(plan=plan)
        command.add_argument(
            "--tables", required=True, help="folder of input tables; only read"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    args.plan(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
