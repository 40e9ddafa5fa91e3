"""Reusable DataFrame plans for jobs: feed validation, star joins and bridge joins."""
