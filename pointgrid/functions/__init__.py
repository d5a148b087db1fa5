"""Column expressions: WKT coordinates, distances, the grid."""
