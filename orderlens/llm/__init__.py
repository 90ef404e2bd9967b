"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

- Null text is treated as empty, texts are never truncated, and empty input produces empty output.
- ``doc_id`` should be unique and non-null. Rows that share an ID are treated as the same document,
  and each gets a result. Each operator documents how it handles null IDs.
- Operators that return documents preserve all other columns, regardless of their names. An input
  column is only overwritten if the operator adds a column with the same name.

``orderlens.llm.queries`` applies each operator to a folder of tables.
"""
