"""The warehouse jobs, each a lazy DataFrame plan over the extracts."""
