"""Operators that prepare a text corpus for training language models.

Each operator reads only the columns listed in its docstring and ignores the rest. Operators that return one row per
input row can pass columns through with ``keep``; an output column replaces a passthrough column of the same name.

If ``spark.sql.execution.arrow.maxBytesPerBatch`` is not set on the session, the first operator sets it to 4 MiB.
The setting is not restored afterwards, because Spark reads it lazily at execution time.
"""

from kithstar.session import pickle_module_by_value

pickle_module_by_value(__name__)
