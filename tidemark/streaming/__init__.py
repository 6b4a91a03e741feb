"""Micro-batch forms of ingestion and current-state maintenance."""
