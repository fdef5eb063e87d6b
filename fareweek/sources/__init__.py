"""Sources: the gzip feed scan and the feed's Parquet tables."""
from fareweek.sources.tables import fare_lines, feed_files, price_replies

__all__ = ["fare_lines", "feed_files", "price_replies"]
