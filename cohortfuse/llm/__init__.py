"""Text corpus preparation for LLM training: filtering, deduplication, mixing, tokenization and archiving.

The rest of the library does not depend on this package. Its operators follow these conventions:

- They read only the specified columns, so other columns may have any name. An operator that adds
  columns to its input overwrites existing columns with the same name.
- IDs are integers. Texts are never truncated, and null text is treated as an empty string.
- During tokenization and scoring, invalid UTF-8 bytes are treated as U+FFFD.
- Empty input produces an empty result with the usual schema.
"""
