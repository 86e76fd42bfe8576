"""Operators that clean, deduplicate, score, tokenise and shard text for training language models."""
