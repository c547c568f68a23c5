"""Set-piece analytics on Spark.

Corner kicks, possessions, shots, freeze frames and match sheets of football
event data, computed with the DataFrame API so the same code runs on one
season or on a multi-season archive spread over a cluster.
"""

from setpiece.config import CornerConfig, config_for

__all__ = ["CornerConfig", "config_for"]
