"""Readers and writers for exports, landing directories, archives and scratch space."""
