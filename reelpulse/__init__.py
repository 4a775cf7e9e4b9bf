"""Viewing-event analytics on Spark.

Batch views, event-time window views, speed-layer logs and dashboard reports
over media-playback events, all expressed with DataFrame and Spark SQL
operations so that Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["schema"]
