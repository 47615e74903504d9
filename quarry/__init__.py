"""quarry: Spark jobs that turn raw shop access logs and loan extracts into tables and reports.

Sub-packages:

* ``quarry.functions`` - Column expressions (log-line fields, loan conversions).
* ``quarry.operators`` - reusable DataFrame operators (aggregates, top-k, sessions,
  sketches, graph ranking, clustering).
* ``quarry.sources`` - readers for tables, text and CSV, and table writers.
* ``quarry.plans`` - the end-to-end transforms, DataFrame in and DataFrame out.
* ``quarry.streaming`` - Structured Streaming versions of the loaders.
* ``quarry.jobs`` - runnable jobs that take a session and an input folder.
"""

__version__ = "0.1.0"
