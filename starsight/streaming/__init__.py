"""Structured Streaming forms of the analyses: results kept current as order lines or
landing files arrive, restartable from a checkpoint without losing or double counting
lines."""
