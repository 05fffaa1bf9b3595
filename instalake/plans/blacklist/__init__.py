"""Blacklist decoding, publishing, maintenance and monitoring. See `streaming` for ingestion from the topic."""
