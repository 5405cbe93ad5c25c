"""Streaming jobs over the till stream: exactly-once ingest, live window revenue, visit sessions."""
