"""cairn: Spark-native batch and streaming analytics.

Operators take and return DataFrames and are written with the public
DataFrame / SQL / Structured Streaming API, so Catalyst plans them and the
work is partitioned and shuffled by Spark.  ``cairn.plans`` binds the
operators to concrete tables as runnable jobs.
"""

from cairn.session import build_session, checkpoint_root, output_root, table_path

__all__ = ["build_session", "checkpoint_root", "output_root", "table_path"]
