"""Reports kept current while source rows arrive, on Structured Streaming."""
