"""Toxicity scoring by k-nearest-neighbour search over labelled examples."""
