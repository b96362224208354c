"""Structured Streaming jobs: train one model per feed and stream interval as payload lines arrive."""
