"""Reading tables, writing versioned stage outputs, and CSV export parsing."""
