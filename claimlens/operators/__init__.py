"""DataFrame-to-DataFrame operators: curation, star schema, reports, profiling, quality checks."""
