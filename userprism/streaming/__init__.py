"""Structured Streaming jobs that keep feature tables current as export files arrive."""
