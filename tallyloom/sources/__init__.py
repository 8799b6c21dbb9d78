"""Readers for archived topic records, Kafka topics, JSON-lines backfills and offset commits."""
