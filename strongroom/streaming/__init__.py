"""Structured Streaming versions of ingest and the live reports.

Every stream reads the transaction feed as files arriving in a landing folder, in arrival
order, and writes through ``foreachBatch`` into an ``EpochStore``: each micro-batch writes its
output under its own epoch folder, replacing only that folder. A micro-batch that is replayed
after a stop (Spark replays the last uncommitted epoch with the same input) therefore rewrites
its own output instead of adding to it, so results survive restarts without double counting.
"""

from strongroom.streaming.store import EpochStore
from strongroom.streaming.feed import feed_stream, run_available

__all__ = ["EpochStore", "feed_stream", "run_available"]
