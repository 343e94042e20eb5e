"""Structured Streaming jobs that keep tables up to date between batch loads.

Late data is always accepted, so there are no watermarks. Results do not depend on arrival order or
micro-batch boundaries, and all writes are idempotent, so restarts do not affect results either.
"""
