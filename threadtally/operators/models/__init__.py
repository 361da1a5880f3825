"""Lightweight ML models. Features and training run on Spark; only coefficients are collected."""
