"""Half-hourly electricity market analytics on Spark.

Raw generation readings, wholesale index prices and the unit register are loaded from
landed API responses into date-partitioned Parquet, restatements are resolved, every
reading is attributed to its registered operator, and the marts (operator output and
load factor, fuel mix, national concentration, estimated market value and the daily
operator scorecard) are built, checked, exported and upserted into published history.

Every step is a DataFrame-to-DataFrame function; I/O happens only in ``sources`` and
``sinks``. ``gridmart.jobs`` wires the steps to a folder of tables.
"""

__version__ = "0.1.0"
