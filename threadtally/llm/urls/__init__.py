"""URL filtering by rules and by the words in hosts and paths."""
