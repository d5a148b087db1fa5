"""Table-level jobs built from the operators."""
