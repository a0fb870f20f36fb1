"""DataFrame operators: case cleaning, party parsing, registry enrichment and reports."""
