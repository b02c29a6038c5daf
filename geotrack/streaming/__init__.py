"""The live recorder on Structured Streaming."""
