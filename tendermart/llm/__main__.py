"""Command-line interface: ``python -m tendermart.llm <query> <data_dir> <output_dir>``."""

from __future__ import annotations

import argparse

from tendermart.llm import queries
from tendermart.session import build_session

_QUERIES = (
    queries.page_languages,
    queries.document_licenses,
    queries.document_pieces,
    queries.near_duplicate_components,
    queries.best_inner_products,
    queries.document_shards,
    queries.archived_pages,
    queries.nearest_embeddings,
    queries.document_quality,
    queries.packed_documents,
    queries.embedding_triplets,
    queries.whitened_embeddings,
    queries.benchmark_leaks,
)


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="tendermart.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument("output_dir", help="new folder for the result, as Parquet")
    options = parser.parse_args()
    options.query(build_session(), options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
