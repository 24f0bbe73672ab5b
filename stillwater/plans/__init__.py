"""plans of stillwater."""
