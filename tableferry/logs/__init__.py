"""Message logs: the JSON lines that a sync's reader emits for its writer to consume.

Logs are stored as tables with ``job_id``, ``line_no`` and ``line_text`` columns. One table can hold multiple jobs.
"""
