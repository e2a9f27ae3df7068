"""Structured Streaming jobs that incrementally update outputs as source files arrive."""
