"""Relational building blocks of the slot-receiver analysis."""
