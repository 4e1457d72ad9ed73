"""Compress vectors to a few bytes each using product quantization with exact integer arithmetic."""
