"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators handle edge cases as follows:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Each text is loaded in full. Task memory scales with the longest text, not the partition size.
- Each input row produces one output row, including duplicates and rows with a null id.
- Input columns pass through, nulls included. Output columns replace input columns of the same name.
- Empty input produces an empty result with the usual schema.
"""
