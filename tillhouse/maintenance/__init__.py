"""Data lake maintenance jobs: quarantine replay, corrections, erasure, compaction and migration."""
