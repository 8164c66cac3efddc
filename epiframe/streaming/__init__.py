"""Structured Streaming jobs: incremental ingest of wide extract files,
denied-access alerts and access-event deduplication. Each job keeps its
progress and state in a checkpoint folder, so a stopped job restarts where
it left off without losing or repeating output."""
