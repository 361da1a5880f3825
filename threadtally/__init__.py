"""Ingest, store and report on a microblog archive of users, posts and replies with Spark."""

__version__ = "0.1.0"
