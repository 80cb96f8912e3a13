"""Operators for preparing LLM training data: search, deduplication, filtering and token files.

Unless documented otherwise, all operators handle edge cases as follows:

- Rows with a null ID are excluded. Rows are deduplicated by ID, keeping the maximum if they differ.
- Null text is treated as an empty string. Text is never truncated.
- Columns that an operator does not use are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
