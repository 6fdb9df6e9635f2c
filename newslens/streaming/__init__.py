"""Structured Streaming jobs: live counts, tagging and incremental ingest.

Each job takes a streaming DataFrame (any source: files landing in a
folder, Kafka, ...) plus a table folder and a checkpoint folder in shared
storage. Offsets and state live in the checkpoint, so a restarted query
resumes without losing or repeating input.
"""
