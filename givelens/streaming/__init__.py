"""Incremental and streaming loading of the donation log."""
