"""Distributed network training: a single model, many candidates at once, or one model per site."""
