"""Input table readers, raw response parsers and output tables."""
