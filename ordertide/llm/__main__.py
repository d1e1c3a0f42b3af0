"""Run a corpus report on a data directory and save it: ``python -m ordertide.llm near_copies /data /reports/copies``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ordertide.llm import queries
from ordertide.session import build_session

REPORTS = (
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_languages,
    queries.document_licenses,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="ordertide.llm", description="Reports on a text corpus."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument("output", help="new Parquet folder for the result")
    parsed = parser.parse_args(argv)
    reports[parsed.report](build_session(), parsed.data).write.parquet(parsed.output)


if __name__ == "__main__":
    main()
