"""Streaming jobs that incrementally update stored tables as files arrive.

Input may be arbitrarily late or out of order, so there are no watermarks, and state is kept in the
stored tables rather than an unbounded state store. Every merge is idempotent, so replaying a
micro-batch after a restart causes no data loss or duplicates.
"""
