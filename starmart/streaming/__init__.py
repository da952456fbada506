"""Tables maintained incrementally with Structured Streaming.

Rows may be duplicated and arrive arbitrarily late, so a watermark could never safely expire state.
The jobs therefore store their state in tables, and each micro-batch rewrites only the affected keys.
"""
