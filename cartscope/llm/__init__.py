"""Operators for preparing training text: scoring, tokenising, deduplicating, scanning and packing."""
