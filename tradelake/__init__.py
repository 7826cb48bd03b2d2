"""tradelake: a Spark-native warehouse and analytics library for brokerage documents.

Raw customer, account and trade-bucket documents are cleaned into a six-table
star schema (five dimensions and one trade fact), with a quarantine of rejected
rows, foreign-key checks and a load audit. On top of the warehouse sit business
questions, raw-data profiles, validations, incremental merges from a landing
feed and Structured Streaming jobs. Every step is a DataFrame plan built from
Spark's own functions, so Catalyst and AQE choose the physical strategy.
"""

from tradelake.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
