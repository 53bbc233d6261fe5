"""Run one corpus job on a folder of tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wardline.llm import jobs
from wardline.session import build_session

JOBS = (
    jobs.archived_pages,
    jobs.license_labels,
    jobs.repetition_verdicts,
    jobs.quality_scores,
    jobs.simhash_components,
    jobs.repeated_passages,
    jobs.nearest_embeddings,
    jobs.token_round_trip,
    jobs.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result to Parquet, or print its first rows."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="wardline.llm", description=__doc__)
    parser.add_argument("job", choices=jobs_by_name)
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", help="new Parquet folder; without it, first rows are printed"
    )
    args = parser.parse_args(argv)
    result = jobs_by_name[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
