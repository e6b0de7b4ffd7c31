"""Serving jobs for traveller-facing outputs: selection menus, layover curves and safe layovers."""
