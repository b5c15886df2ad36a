"""Restartable batch jobs that update stored tables."""
