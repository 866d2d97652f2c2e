"""Batch jobs that run a plan and commit the results to a store or an output folder."""
