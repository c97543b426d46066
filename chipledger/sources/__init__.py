"""I/O for input folders, warehouse tables, job checkpoints, exports and scratch storage."""
