"""Demand, delivery and product models.

Training statistics and predictions are computed in Spark; only model parameters are collected to
the driver. Fitting is eager.
"""
