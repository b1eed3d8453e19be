"""Raw table readers and result storage."""
