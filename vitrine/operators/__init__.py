"""Distributed operators the reports build on."""
