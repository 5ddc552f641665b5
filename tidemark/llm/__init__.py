"""Jobs that prepare training text: quality, language, toxicity, duplicates, leaks, packing."""
