"""Structured Streaming jobs: catalog ingest and best-price refresh, resumable and replay-safe."""
