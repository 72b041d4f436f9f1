"""End-to-end batch jobs: prepare datasets, train models, score requests and log predictions."""
