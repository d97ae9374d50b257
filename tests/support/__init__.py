"""Shared test utilities: input builders, a pure-Python reference parser and row assertions."""
