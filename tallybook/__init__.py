"""Partner-ledger analytics on Spark.

Receivables and payables reporting over double-entry ledger tables: closing
balances, opening-and-movement summaries and statements of account for every
partner at once, plus the audits that keep those reports trustworthy.

Layout:

* ``sources``   – typed table loading and "current version" resolution.
* ``functions`` – column expressions (amount splitting, statement labels).
* ``operators`` – reusable DataFrame operators (scoping, attribution, scans).
* ``plans``     – report plans driven by a :class:`ReportSpec`.
* ``jobs``      – named, parameterised jobs taking ``(spark, path)``.
* ``streaming`` – incremental and streaming maintenance of the same results.
"""

from tallybook.spec import ReportSpec

__all__ = ["ReportSpec"]
