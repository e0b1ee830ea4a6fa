"""pitwise: point-in-time feature engineering and tabular modelling on Spark.

The library turns a table of prediction points (samples) and a table of history
(events) into a wide feature table, cleans and encodes columns, selects features
and trains boosted-tree models, all as Spark DataFrame and Spark ML jobs.

Sub-packages:

- ``sources``: readers and writers (parquet tables, CSV, catalog SQL, JDBC,
  seeded synthetic tables).
- ``functions``: column-expression builders (aggregate registry, top-k,
  calendar and elapsed-time expressions, text keys).
- ``operators``: DataFrame -> DataFrame operators and fitted estimators
  (point-in-time joins, cleaning, encoding, selection, models, metrics).
- ``plans``: end-to-end jobs that read a folder of tables and compose the
  operators into one lazy plan.
- ``streaming``: incremental versions of the log roll-ups for file streams.
"""

__version__ = "0.1.0"
