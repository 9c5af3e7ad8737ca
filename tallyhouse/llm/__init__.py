"""Text corpus preprocessing for language model training.

Operators take DataFrames with an integer `doc_id` and a `text` column, or pages and vectors as
documented in their modules. Spark handles partitioning, counting, joins and shuffles; NumPy and
Arrow process bounded-size batches within each task. `jobs` runs each operator on a table directory.

Unless an operator documents otherwise:

- Null text is treated as empty. Each text is processed whole, so it must fit in memory.
- Each input row produces one output row, including duplicate rows and rows with a null id.
- Empty input produces empty output.
- Extra columns are passed through unread. Output columns overwrite input columns of the same name.
"""
