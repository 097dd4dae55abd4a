"""DataFrame-to-DataFrame transformations and models. None of them reads from or writes to the warehouse."""
