"""Text preprocessing for language-model training: filtering, deduplication, archiving, search and packing.

Nothing else in the library depends on this subpackage. All its operators handle edge cases the same way:

- Rows with a null id are dropped, since the output could not reference them.
- Rows are deduplicated by id, keeping the row with the maximum content value.
- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference have no effect on it, regardless of their names.
"""
