"""Models trained on ad and activity data. Results are deterministic for a given input."""
