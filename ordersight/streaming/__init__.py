"""Incremental jobs: documents, bucket counts and lateness kept current as rows arrive."""
