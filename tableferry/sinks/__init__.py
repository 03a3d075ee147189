"""Destination tables that commit data and sync state together atomically."""
