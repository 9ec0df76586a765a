"""Business logic as DataFrame transformations, with no dependency on file paths or the current time."""
