"""Structured Streaming jobs over the rating feed: event ingestion with deduplication, the current
ratings upsert, rating history, daily vote gains and watermarked hourly counts."""
