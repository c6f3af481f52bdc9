"""Structured Streaming jobs: running revenue, the run leaderboard, page landing and curation."""
