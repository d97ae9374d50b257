"""Fault injection for simulating a job crash at a chosen point."""

from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def inject_crash(target_class, method_name, should_crash=lambda *args: True):
    """Return a patch that makes a method raise ``SimulatedCrash`` when ``should_crash`` is true."""
    original = getattr(target_class, method_name)

    def wrapper(*args):
        if should_crash(*args):
            raise SimulatedCrash
        return original(*args)

    return patch.object(target_class, method_name, wrapper)
