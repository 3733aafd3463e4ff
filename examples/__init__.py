"""Example user-defined pipelines built on rowtide."""
