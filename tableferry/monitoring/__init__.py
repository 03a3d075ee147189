"""Monitoring reports for all sync runs, built from raw exit codes, stderr, requests and logs."""
