"""Reading the five raw tables under fixed schemas, and publishing results."""
