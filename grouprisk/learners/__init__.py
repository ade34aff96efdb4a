"""Weighted learners whose passes over the rows run on executors.

Row weights in fair training are constant within a *cell*: a combination of
the rows' groups (and label class, and split). Every learner here therefore
aggregates unweighted sums per cell on the executors and applies the cell
weights on the driver, where only ``cells x parameters`` numbers live.
"""
