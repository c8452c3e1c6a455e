"""Directory, clerk and visit reports."""
