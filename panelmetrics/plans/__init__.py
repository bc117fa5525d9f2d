"""Composed jobs that read and write the stored layers."""
