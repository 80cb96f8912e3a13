"""CLI for the training-data reports: `python -m cuadre.llm JOB --source FOLDER [--output FOLDER]`."""

import sys

from cuadre.cli import main
from cuadre.llm import queries

JOBS = (
    queries.exact_top_k,
    queries.embedding_near_duplicates,
    queries.minhash_near_duplicates,
    queries.repeated_substrings,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.sentencepiece_round_trip,
    queries.power_of_two_packing,
    queries.seekable_token_files,
    queries.warc_round_trip,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
