"""Raw inputs, cleaning, storage and incremental merges."""
