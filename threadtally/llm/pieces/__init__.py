"""SentencePiece encoding and decoding with a unigram model."""
