"""Batch analytics on landed payment-card transactions, built on Spark DataFrames."""
