"""Snapshots, dumps and mirrors."""
