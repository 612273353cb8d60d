"""changeflow: change-data-capture processing on Spark DataFrames.

The library turns raw change feeds (Kafka records or files of the same
shape) into an append-only bronze history, audits the feed itself, applies
the history into current-state and versioned tables, produces change feeds
from table exports, and judges connector health from recorded status polls.

Every job is a ``DataFrame -> DataFrame`` transformation built from Spark's
own column expressions, so the same code runs in batch and in Structured
Streaming and is planned by Catalyst.
"""

__all__ = ["schemas"]
