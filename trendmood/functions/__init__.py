"""Column expressions, plus the HTML parsing and word segmentation helpers that run inside Arrow UDFs."""
