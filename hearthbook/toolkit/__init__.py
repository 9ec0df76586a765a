"""Spark utilities shared by the operators: intermediate tables, and joins and rankings that handle data skew."""
