"""Sync requests, their DataFrame plans, and their execution against a source and a destination."""
