"""functions of stillwater."""
