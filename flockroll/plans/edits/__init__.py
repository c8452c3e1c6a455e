"""Updates and inserts requested by the app."""
