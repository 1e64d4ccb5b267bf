"""ledgerspark: a general-ledger warehouse built on Spark DataFrames.

Business documents become balanced double-entry postings, ledger feeds load
into a star schema of companies, accounts, cost centers, profit centers,
document types and fiscal periods, and reports reconcile and summarise the
ledger. Subpackages:

- ``sources``: fixed-schema readers, warehouse writers, SQL over the tables.
- ``functions``: column expressions for money, sides, the fiscal calendar
  and seeded draws.
- ``operators``: DataFrame-to-DataFrame building blocks (dimensions,
  posting, journal validation, reports, KPIs, checks).
- ``plans``: jobs that read source tables from a folder and run operators.
- ``streaming``: Structured Streaming versions of the loads.
"""

__version__ = "0.1.0"
