"""Restartable streaming queries. Each function returns a writer to start with a checkpoint and a trigger.

Rows may be duplicated or arrive arbitrarily late, so no watermark could safely evict state. The
queries persist their state in tables instead of a state store, and every step is idempotent.
"""
