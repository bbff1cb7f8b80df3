"""Feature engineering, training and scoring for customer and order behaviour models.

A fitted model is a small set of parameters or a lookup table. It is stored as a regular warehouse
table and scores rows with plain column expressions and joins.
"""
