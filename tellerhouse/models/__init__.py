"""Predictive models. Features, training and scoring all run on Spark; only coefficients leave the executors."""
