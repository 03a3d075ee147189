"""Batch analysis of source catalogs and sync requests across any number of databases and syncs."""
