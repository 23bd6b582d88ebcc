"""Relational operators over nested orders: flattening, dedupe, enrichment, merges."""
