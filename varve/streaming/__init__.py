"""Streaming ingestion. Each micro-batch is a Delta load with its own load session.

State is kept in published tables rather than a state store, so late-arriving rows are never
dropped, hot keys are pre-aggregated as in any batch, and the load log makes micro-batch retries
idempotent.
"""
