"""Structured Streaming versions of the batch loads.

Order lines can arrive arbitrarily late and must not be dropped, so a watermark could never evict
streaming state. These jobs therefore keep their state in their target tables, and label each
write with its micro-batch ID so that replaying a batch after a failure is idempotent.
"""
