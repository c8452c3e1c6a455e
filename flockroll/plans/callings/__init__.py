"""Calling reports and the calling workflow."""
