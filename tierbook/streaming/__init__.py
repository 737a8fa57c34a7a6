"""Structured Streaming jobs over the activity feed and the export landing folder."""
