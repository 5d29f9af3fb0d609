"""Text corpus preparation for language-model training: filtering, deduplication, tokenization, packing and archiving.

No other part of the library imports this package. `fleetlake.llm.queries` runs each operator on a directory of tables.

All operators follow the same input conventions:

- Only the documented columns are selected, so extra input columns never cause name collisions.
- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped because they cannot be identified in the output. Rows are deduplicated by id, keeping
  the one with the greatest values; see `fleetlake.llm.corpus.deduplicate_by_id`.
- Empty input produces an empty result.
"""
