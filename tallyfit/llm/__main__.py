"""Run a corpus job on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyfit.llm import jobs
from tallyfit.session import build_session

JOBS = {
    "licenses": jobs.document_licenses,
    "secrets": jobs.document_secrets,
    "toxicity": jobs.document_toxicity,
    "token-counts": jobs.document_token_counts,
    "fingerprints": jobs.document_fingerprints,
    "near-duplicates": jobs.document_near_duplicates,
    "packing": jobs.document_packing,
    "archive": jobs.page_archive,
    "embedding-duplicates": jobs.embedding_near_duplicates,
    "round-trips": jobs.document_round_trips,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = argparse.ArgumentParser(prog="tallyfit.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder with the input tables")
    parser.add_argument("result_dir", help="a new folder for the result")
    options = parser.parse_args(argv)
    JOBS[options.job](build_session(), options.data_dir).write.parquet(
        options.result_dir
    )


if __name__ == "__main__":
    main()
