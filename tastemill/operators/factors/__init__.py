"""Biased matrix factorization: prediction = mean + user bias + title bias + dot(user factors, title factors).

:mod:`.least_squares` learns biases and factors jointly, and :mod:`.biases` fits a bias-only baseline.
:mod:`.model` is the recommender. :mod:`.search` and :mod:`.in_task` retrieve each user's top-k titles without scoring
all user-title pairs.
"""
