"""K-means that fits many models at once.

Choosing k takes hundreds of fits: every k, every fold, several initializations. Fitted one by one with MLlib, each
would scan the data dozens of times, and none could start from given centroids. In :mod:`.fitting`, one Spark pass runs
an iteration of every model: tasks compute partial sums per model and centroid (:mod:`.in_task`), and only those sums
are collected. :mod:`.cells` provides the initial centroids and prunes most of the distance computations in a pass.
:mod:`.centroids` assigns rows to clusters with a plain column expression.
"""
