"""Operators that turn a crawled corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise:

* an operator reads only the columns it names, so the input may have extra columns with any name. `drop_*` functions
  preserve all input columns; other functions return only their own output columns;
* null text is treated as empty, and text length is unlimited: memory scales with the longest text, not table size;
* rows with the same id and text count as one document, and each receives that document's result;
* empty input produces an empty result.

Texts, lines, shingles and vectors are identified by 64-bit hashes. Nothing else in the library imports this package.
"""
