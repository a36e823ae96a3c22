"""Relational analyses over the star schema, each a function from DataFrames to a lazy
DataFrame.  None of them collects, caches or changes session settings."""
