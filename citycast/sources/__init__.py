"""Sources: landing tables, lookups, HTML listing pages, stage CSV text and HTTP fetches."""
