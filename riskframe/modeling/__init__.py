"""Probability-of-default models using MLlib's gradient-boosted trees: training, selection, tuning and explanation.

Row-level data stays on the executors. Only models and per-fold, per-tree or per-feature scores reach the driver.
"""
