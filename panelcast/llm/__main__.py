"""Command-line entry point for corpus jobs: ``python -m panelcast.llm JOB --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from panelcast.llm import jobs
from panelcast.session import build_session
from panelcast.sources.tables import write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.url_verdicts,
        jobs.quality_verdicts,
        jobs.quality_scores,
        jobs.document_languages,
        jobs.document_likelihoods,
        jobs.near_duplicate_texts,
        jobs.near_duplicate_vectors,
        jobs.source_mix,
        jobs.packed_pieces,
        jobs.token_alignments,
        jobs.nearest_vectors,
        jobs.mined_triplets,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, optionally write its result, and show the first rows."""
    job_help = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="panelcast.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="folder to store the result in, as Parquet")
    args = parser.parse_args(argv)
    result = JOBS[args.job](build_session(), args.data)
    if args.output:
        result = write_table(result, args.output)
    result.show(truncate=40)


if __name__ == "__main__":
    main()
