"""Regression models that predict the cart size of a store visit."""
