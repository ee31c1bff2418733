"""stockpulse: inventory and purchasing analytics as Spark jobs.

``sources`` reads and writes the tables, ``functions`` holds column helpers,
``operators`` the DataFrame-to-DataFrame logic, ``plans`` the jobs over a folder
of tables, and ``streaming`` the running totals kept by Structured Streaming.
"""

__version__ = "0.1.0"
