"""Jobs that read and import roster exports."""
