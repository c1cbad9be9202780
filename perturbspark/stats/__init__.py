"""Statistical tests and summaries, each computed for all groups in a single Spark job.

No operator requires a group to fit in a single task: tests use mergeable moments, and order-dependent
operators check group sizes and distribute large groups across multiple tasks.
"""
