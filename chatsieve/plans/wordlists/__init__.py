"""Jobs that weight, audit and expand the manually curated word lists."""
