"""Reading landed feeds and writing or reading back exported reports."""

from fleetpulse.sources.feeds import load_feeds, read_feed, read_feed_jdbc, read_samples

__all__ = ["load_feeds", "read_feed", "read_feed_jdbc", "read_samples"]
