"""Structured Streaming jobs over a landing folder.

Each function starts a query that processes all available files and then stops. On restart, it
resumes from its checkpoint. Historical data arrives newest first, so there are no watermarks and
late data is never dropped. Results are independent of batch boundaries, order and duplicates.
"""
