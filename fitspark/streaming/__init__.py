"""Continuous jobs on Structured Streaming: payload import, CSV folder, weekly summary."""
