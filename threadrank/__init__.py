"""threadrank: thread scoring and leaderboards for a social-network event feed.

Posts, comments, likes and friendships arrive as typed tables or as raw wire
lines. The library attaches every comment to the post at the root of its
thread, scores threads with a linear ten-day decay, keeps keyed state tables
across micro-batches and reports the top threads whenever the ranking changes.
Every operator is a plain function from DataFrames to DataFrames, so the same
rules run over stored tables and, through Structured Streaming, over live
feeds.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
