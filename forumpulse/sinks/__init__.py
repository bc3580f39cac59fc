"""Sinks: tables and indexes with idempotent batch writes."""
