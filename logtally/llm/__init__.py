"""Operators that turn a text corpus into training data: filtering, deduplication, tokenization and packing.

All operators handle edge cases the same way. Null text is treated as an empty string, and invalid UTF-8
bytes become U+FFFD. Each input row is a separate document, including duplicate rows and rows with a null id.
Empty input produces an empty result with the usual schema. An operator reads only its documented columns,
so extra columns can have any name; filters pass them through unchanged.
"""
