"""Command-line interface for running warehouse jobs and predefined queries."""

from waycairn.cli.parser import main

__all__ = ["main"]
