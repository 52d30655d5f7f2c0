"""Operators that prepare text corpora for language-model training.

Unless documented otherwise, each operator takes a DataFrame of documents with a long `doc_id`
column and a string `text` column, and follows these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, regardless of name. `drop_...` functions return them unchanged.
  When columns are passed through with `keep`, output columns overwrite any with the same name.

Each operator documents how it handles ties, duplicate rows and null ids.
"""
