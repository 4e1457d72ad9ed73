"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length."""
