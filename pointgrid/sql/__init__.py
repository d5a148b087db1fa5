"""The filters and their helpers as SQL functions."""
