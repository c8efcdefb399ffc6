"""outpost: Spark jobs for the operational data of a multiplayer survival game.

The library loads service extracts into a star-schema warehouse (type-1
upserts, daily snapshots, a run audit), answers cross-service reports,
computes dashboard rates, quantiles and health views from metric samples
and JSON logs, and derives ledger balances, exam progress, eligibility and
event-delivery outcomes from event logs, in batch and with Structured
Streaming.

Every job is a function of DataFrames (or of a folder of Parquet extracts)
that returns a DataFrame; nothing is collected to the driver except small
validation and audit summaries.
"""

__version__ = "0.1.0"
