"""Text preprocessing operators for language model training. The rest of the library does not import them.

See ``README.md`` in this directory for details of each operator. All operators follow these conventions:

- Null text is treated as an empty string, and an empty input table produces an empty result.
- Text is never truncated, regardless of length.
- Each operator reads only its specified columns. Operators that filter or rewrite documents pass
  all other columns through unchanged, regardless of their names.
"""
