"""Reusable DataFrame transformations; each accepts batch or streaming input
unless its docstring says otherwise."""
