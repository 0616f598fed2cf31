"""Jobs: reports over snapshot folders, loads, and the store-changing operations."""
