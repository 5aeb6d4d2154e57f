"""Named jobs: each takes a Spark session and a folder of raw tables."""
