"""Run one corpus job over a data folder, and write its result as Parquet to a new folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from callsweep.llm import queries
from callsweep.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.document_fingerprints,
        queries.permutation_neighbours,
        queries.toxic_segments,
        queries.kd_tree_shards,
        queries.water_filling_mix,
        queries.bag_minhash_classes,
        queries.subword_languages,
        queries.warc_round_trip,
        queries.cost_balanced_packing,
        queries.host_reputation_verdicts,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = ArgumentParser(prog="callsweep.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS, metavar="JOB", help="one of: %(choices)s")
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](spark or build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
