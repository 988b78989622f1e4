"""Batch jobs that process claims from Bronze through Silver to Gold."""
