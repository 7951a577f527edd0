"""The batch jobs: they read and write the lake and the warehouse, and can all be run again."""
