"""Jobs and runnable reports over the feed's tables."""
