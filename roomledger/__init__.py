"""Validated loading and grouped reporting over a parent/child table pair on Spark.

The shipped instance is student housing: a ``rooms`` parent table, a ``students``
child table, and JSON deliveries that refresh or update them.  Every job is a
DataFrame plan; nothing is collected on the way to a sink except bounded
summaries (counts, small status rows).
"""

__version__ = "0.1.0"
