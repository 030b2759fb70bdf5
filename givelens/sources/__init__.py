"""Readers for the donation tables and uploaded files."""
