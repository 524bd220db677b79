"""The command line of the corpus jobs: ``python -m routebook.llm JOB DATA_DIR``."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from routebook import cli
from routebook.llm import jobs

JOBS_BY_SUBJECT = {
    "Cleaning": (
        jobs.document_languages,
        jobs.text_duplicates,
        jobs.repeated_passages,
        jobs.repaired_conversations,
    ),
    "Embeddings": (jobs.embedding_duplicates, jobs.nearest_embeddings),
    "Tokens": (jobs.piece_round_trip, jobs.packed_documents, jobs.token_corpus),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the corpus job named in ``argv`` and return the exit code."""
    return cli.main(argv, JOBS_BY_SUBJECT)


if __name__ == "__main__":
    sys.exit(main())
