"""hearthbook: household-ledger analytics for every household at once, on Spark.

Each operator is a pure DataFrame function keyed by ``user_id``; jobs in
``hearthbook.plans`` read the stored tables from a folder and return the
result DataFrame of one report or maintenance run.
"""

__all__ = ["schemas", "session"]
