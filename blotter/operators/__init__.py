"""Table-level operators: ingest, features, k-means, profiles and diagnostics."""
