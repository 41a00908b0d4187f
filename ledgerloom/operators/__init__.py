"""Reusable DataFrame operators the models are made of."""
