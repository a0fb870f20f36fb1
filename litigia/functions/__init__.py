"""Column-level helpers: text cleaning, codes, dates and exact percentages."""
