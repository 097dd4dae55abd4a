"""Nearest-neighbour search over shared ratings, and the recommender built on it.

*Subjects* are the entities being compared and *vias* are the join keys that link them: users and titles, or vice
versa. Similarity covers only the vias that two subjects share. A self-join on the via would produce every pair of
raters of every title, so the exact search splits the work into three cases instead:

* *Hubs* are the few hot vias shared by a large fraction of subjects. They are never expanded into pairs; each subject
  stores its hub ratings as columns. Subjects with identical hub ratings form a *class*. Among class members that
  share no other via with the query subject, only the lowest ids can be nearest neighbours. See :mod:`.index`.
* Query subjects are hash-partitioned into *blocks* of bounded size. A block receives the raters of only the vias it
  needs, and one task reduces them to the nearest neighbours. No pairs are shuffled. See :mod:`.blocks` and
  :mod:`.in_task`.
* A subject that needs too many ratings to fit in a block is *wide*. Its sums are computed with salted joins and
  aggregation, with the same result. See :mod:`.by_joins`.

:mod:`.search` combines the three. :mod:`.model` is the recommender, and :mod:`.candidates` selects the titles for it
to score. :mod:`.approximate` finds a few approximate neighbours for every subject at a cost that grows only with the
number of ratings.
"""
