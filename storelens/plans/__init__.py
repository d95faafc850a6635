"""End-to-end jobs: loading, publishing, refreshing and incremental loads."""
