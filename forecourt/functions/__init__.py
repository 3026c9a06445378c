"""Expressions over single values, and the array kernels that run inside tasks."""
