"""End-to-end jobs and ready-made queries over stored tables."""
