"""Run the same job definition in batch mode or on Structured Streaming."""
