"""operators of stillwater."""
