"""End-to-end jobs composed from the operators: enrichment and reports."""
