"""Structured Streaming jobs that incrementally update tables as files arrive.

Handshakes and charges arrive weeks late and none may be dropped, so a watermark could never evict state from
a state store. The streams keep their state in tables instead. Each micro-batch is aggregated, looks up only
its own keys, and either appends its changes or overwrites only the affected date partitions. Results don't
depend on arrival order, batch sizes or restarts.
"""
