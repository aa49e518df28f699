"""Operators that turn a text corpus into training data for language models.

All operators follow these conventions:

- Operators that add columns preserve all input rows and columns, overwriting any column with the
  same name as an output column. Null text is treated as empty.
- Models are fitted on a sample of configurable size. All other operations process every row and
  its full text.
- Intermediate tables are written to the directory set by ``spark.checkpoint.dir``.

Nothing else in the library imports this package.
"""

from flatbed.session import ship_module_to_executors

ship_module_to_executors(__name__)
