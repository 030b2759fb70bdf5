"""Jobs over a folder of donation tables.

Each job is a function ``job(spark, folder)`` that reads the tables it needs
from ``folder`` and returns a DataFrame. Jobs that publish results also write
them below the session's checkpoint folder.
"""
