"""Structured Streaming jobs that update tables incrementally.

Late-arriving data must update its original day regardless of age, so a watermark could never evict state.
These jobs therefore keep their state in the target tables rather than in Spark's state store, and each
micro-batch touches only the affected partitions.
"""
