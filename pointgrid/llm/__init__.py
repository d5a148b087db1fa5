"""Operators that prepare text for training language models: filters, near-duplicate removal, mixing, sharding, audits."""
