"""Model-based suggestions for clerks. These jobs do not modify any records."""
