"""Structured Streaming jobs that update tables as files arrive in a landing directory."""
