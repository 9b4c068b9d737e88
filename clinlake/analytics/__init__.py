"""Reports and clinical analyses over the stored tables."""
