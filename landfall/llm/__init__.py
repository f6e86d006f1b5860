"""Training-data operators: scoring, filtering, deduplicating, sharding and packing text."""
