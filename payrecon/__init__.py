"""Shift pay and payroll reconciliation for stocktake work, on Spark.

Bookings, rate cards, jobs and workers come from staging tables; paid
amounts come from paysheet CSV files.  The package cleans their text,
prices every shift, and lines up computed job totals with recorded and paid
amounts.  ``payrecon.jobs`` holds the ready-made jobs; the subpackages hold
the building blocks:

* ``functions`` - column expressions (parsing, pricing),
* ``sources`` - staging tables, paysheet files, Parquet outputs,
* ``operators`` - table transforms (cleaning, joins, checks, paysheets),
* ``plans`` - the reconciliation, payroll reports and data-quality reports,
* ``streaming`` - incremental versions fed by arriving bookings and files.
"""

__version__ = "0.1.0"
