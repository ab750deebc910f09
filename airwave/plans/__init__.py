"""End-to-end jobs: operators composed over a folder of stored tables."""
