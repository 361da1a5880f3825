"""Storage-agnostic DataFrame transformations.

The data may be heavily skewed toward a single user, name, thread or key. The operators therefore
aggregate before joining, and use window functions only on partitions whose size is bounded by the
date range. ``skew`` and ``ordered`` handle the joins and running values where that is not enough.
"""
