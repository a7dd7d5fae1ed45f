"""Restartable batch jobs that build and maintain stored tables."""
