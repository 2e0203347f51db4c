"""Batch jobs that build and maintain the stored Bronze, Silver and Gold tables."""
