"""Readers: table folders, the recorder log tree and the message stream."""
