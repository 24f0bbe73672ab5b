"""streaming of stillwater."""
