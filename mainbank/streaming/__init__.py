"""Structured Streaming jobs that incrementally update results as ledger rows and library files arrive."""
