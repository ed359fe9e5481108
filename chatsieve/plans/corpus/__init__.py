"""Jobs that profile the message corpus: data quality checks and word counts."""
