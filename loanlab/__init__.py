"""loanlab: micro-loan analytics as Spark DataFrame jobs.

The package cleans loan listings, audits and profiles them, joins them to
lender lists, draws repeatable samples and splits, encodes categories, and
trains and compares MLlib regressors and classifiers. It also ingests raw
CSV exports with a declared schema and a quarantine, merges them into the
loan table, and follows a status-change feed with Structured Streaming.

Layout:

- ``functions``: column expressions (keyed hashing, CSV field parsing).
- ``operators``: reusable DataFrame operators that take column names.
- ``sources``: table reading, versioned table writes and CSV export.
- ``plans``: the loan analysis itself, as queries and stage jobs.
- ``streaming``: streaming jobs over the update feed.

Every function takes a caller-supplied ``SparkSession`` or ``DataFrame``.
"""

__version__ = "0.1.0"
