"""Input readers, table storage, exports and temporary views."""
