"""silverline: a PySpark toolkit for landing raw files and refining them into bronze and silver lake tables.

Every operator is a plain function over Spark DataFrames (or a Column builder) so that plans stay declarative and
Catalyst can push filters, prune columns and pick join strategies.  The jobs in :mod:`silverline.plans` chain the
operators into the cycle-count, taxi-trip, passenger and staff workloads.
"""

__version__ = "0.1.0"
