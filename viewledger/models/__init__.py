"""Fitted models of views, uploads, channel segments and title topics.

Every model is fitted in Spark on its full training set. Only the model parameters, whose number
does not grow with the row count, are collected on a single node.
"""
