"""Reusable table operators: row choice, offers, taxes, family lines, lookups, graphs."""
