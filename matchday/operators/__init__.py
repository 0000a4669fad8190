"""Table operators: cleaning, curation, sessions, matches, data quality and
approximate summaries."""
