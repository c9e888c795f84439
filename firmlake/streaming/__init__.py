"""Structured Streaming versions of the registry import, hiring trend and posting upserts."""
