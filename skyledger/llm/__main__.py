"""Command-line entry point for the corpus jobs: `python -m skyledger.llm`."""

from skyledger.cli import main
from skyledger.llm import queries

JOBS = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.exact_copies,
    queries.near_copies,
    queries.texts_without_repeats,
    queries.personal_data_spans,
    queries.redacted_texts,
    queries.formatted_conversations,
    queries.source_mix,
    queries.packed_pieces,
    queries.token_file_digests,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
