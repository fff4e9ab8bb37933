"""Readers for landed pages, the landing-zone listing and the run log, and table sinks."""
