"""Pipelines that orchestrate jobs and track their progress."""
