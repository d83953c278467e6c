"""Named jobs over a folder of tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns a DataFrame; those that also publish (index
writes, file outputs, streams) do their writes under the session's
checkpoint folder and return what was written.
"""
