"""Clean, profile and model conflict events on Spark.

``functions``, ``operators`` and ``models`` work on any DataFrame. ``events`` and ``analysis`` apply
them to conflict events, and ``plans`` contains the jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
