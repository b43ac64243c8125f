"""pulseline: a Spark-native engine for job-post engagement analytics.

Posts arrive as saved search responses or as a stream of back-to-back JSON wire
records. They are flattened, enriched (author, place, post type, work mode, UTC
hour) and landed in hour-partitioned Parquet tables; from those, dimensions,
engagement facts and a family of reports are built with DataFrame, SQL and
Structured Streaming APIs only.
"""

__all__ = ["schemas"]
