"""End-to-end jobs: each reads a folder of tables and returns one lazy DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``{name}.parquet``. Jobs compose the operators of ``pitwise.operators`` and do
not collect data to the driver beyond small statistics.
"""
