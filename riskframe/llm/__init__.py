"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, and share these conventions:

- They return every input row, including duplicates, with the result columns added. A result column overwrites an
  input column of the same name. All other columns pass through unchanged, regardless of their names.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Documents are processed whole. A task needs memory for a few megabytes of text, or for the longest document if larger.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
