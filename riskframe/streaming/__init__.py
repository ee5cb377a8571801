"""Streaming features, scores and monitors that update as files arrive and restart without double counting.

The tables contain day offsets rather than event times, and late rows are always included, so no watermarks are
used. Each stream produces the same result as the batch job over the same rows.
"""
