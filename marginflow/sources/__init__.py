"""Readers for the service's tables and writers for its text sinks."""

from marginflow.sources.tables import load, saved, scratch_dir

__all__ = ["load", "saved", "scratch_dir"]
