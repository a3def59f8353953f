"""Batch jobs: loaders, checks, extracts, documents, reports, model, staged run."""
