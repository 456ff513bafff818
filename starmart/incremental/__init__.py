"""Idempotent incremental jobs that update an existing star schema without a full reload."""
