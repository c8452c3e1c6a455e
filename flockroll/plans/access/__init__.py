"""Jobs for user administration, row-level security policies and per-leader views."""
