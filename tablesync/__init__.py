"""tablesync: keep an analytical table in step with a changing source, on Spark.

The package cleans raw appointment extracts, derives business-calendar columns,
enriches rows from lookup tables, reconciles each complete extract with the stored
ledger, reports quality problems and applies only the differences to the ledger and
the warehouse table.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans the whole job.
"""

from tablesync.config import prepare_session, shared_dir

__all__ = ["prepare_session", "shared_dir"]
