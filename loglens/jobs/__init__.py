"""End-to-end batch jobs: read files, compute, write folders."""
