"""Structured Streaming jobs: landing the message log, throughput
monitoring and keeping the silver tables, profiles and marts current."""
