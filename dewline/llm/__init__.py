"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. Its operators share these conventions:

- Documents have ``doc_id`` and ``text`` columns. Annotation operators return one row per input row
  and preserve all other columns, except that output columns overwrite input columns with the same
  name.
- Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Text is
  never truncated, regardless of length.
- Intermediate tables are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
  executor only requires recomputing its partitions of the current step.
"""
